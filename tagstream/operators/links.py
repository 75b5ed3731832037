"""Following links between rows: where chains end, and how attention flows along them.

Both jobs repeat a join until nothing is left to do.  Each round is written as
a table in the given folder and read again, which cuts the plan's lineage, so
a lost executor costs no more than the round under way.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def chain_ends(links: DataFrame, folder: str) -> DataFrame:
    """Follow each link to the end of its chain: id, end, steps.

    ``links`` holds one (id, source) row per id.  A chain ends at the first
    source that has no link of its own; chains that loop have no end and give
    no row.  Every round doubles the steps taken, so a chain of a million links
    needs about 20 rounds.  If some chain is still under way after 2^r steps,
    another row of it ended within the steps of the last round; a round that
    ends none therefore leaves loops only.
    """
    known = links.select(F.col("id").alias("source"), F.lit(True).alias("linked"))
    ends = links.join(known, "source", "left").select(
        "id", F.col("source").alias("end"), F.lit(1).alias("steps"), F.col("linked").isNull().alias("done")
    )
    ends = _stored(ends, f"{folder}/0")
    left, turn = ends.where("not done").count(), 0
    while left:
        turn += 1
        ahead = ends.select(
            F.col("id").alias("end"), F.col("end").alias("next_end"), F.col("steps").alias("more"), F.col("done").alias("next_done")
        )
        moved = ends.where("not done").join(ahead, "end").select(
            "id", F.col("next_end").alias("end"), (F.col("steps") + F.col("more")).alias("steps"), F.col("next_done").alias("done")
        )
        ends = _stored(ends.where("done").unionByName(moved), f"{folder}/{turn}")
        before, left = left, ends.where("not done").count()
        if left == before:
            break
    return ends.where("done").select("id", "end", "steps")


#: Links that are searched for triangles together, on average.
GROUP = 1_000_000


def _triangles_in_group(links: pd.DataFrame) -> pd.DataFrame:
    """Triangles by corner, from links (side, a, b) that hold the sides low-mid, low-high and mid-high."""
    (low, mid), (start, high), (closing, end) = (links.loc[links["side"] == s, ["a", "b"]].to_numpy().T for s in range(3))
    mids, ends = np.unique(closing), np.unique(end)
    closed = np.sort(np.searchsorted(mids, closing) * len(ends) + np.searchsorted(ends, end))
    # Links that no third side can meet are left out.
    kept, able = np.isin(mid, mids), np.isin(high, ends)
    low, mid, start, high = low[kept], mid[kept], start[able], high[able]
    order = np.argsort(start)
    start, high = start[order], high[order]
    first = np.searchsorted(start, low)
    fans = np.searchsorted(start, low, "right") - first
    done, corners = np.cumsum(fans), []
    cuts = np.searchsorted(done, np.arange(0, fans.sum(), GROUP), "right")
    for lo, hi in zip(cuts, [*cuts[1:], len(low)]):
        n = fans[lo:hi]
        link = np.repeat(np.arange(lo, hi), n)
        other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[link]
        key = np.searchsorted(mids, mid)[link] * len(ends) + np.searchsorted(ends, high)[other]
        found = closed[np.minimum(np.searchsorted(closed, key), len(closed) - 1)] == key
        corners += [low[link[found]], mid[link[found]], high[other[found]]]
    ids, counts = np.unique(np.concatenate([low[:0], *corners]), return_counts=True)
    return pd.DataFrame({"id": ids, "triangles": counts})


def triangle_counts(edges: DataFrame, folder: str) -> DataFrame:
    """How closely knit each name's neighbours are: name, neighbours, triangles, clustering.

    ``edges`` holds pairs (author, mentioned) in any direction, repeats and all; a name
    paired with itself alone has no neighbours.  ``clustering`` is the share of a name's
    pairs of neighbours that are neighbours too, null for fewer than two.

    Each link points to the end with more neighbours.  A name then has few links that
    start from it, at most the square root of twice their number, however popular it is,
    and each triangle is found once, from the end that two of its links start from.

    Names are dealt into colours, and each three colours make a group that gets the links
    between them.  So links are shuffled a few times each, but never pairs of links, which
    are far more.
    """
    pair = F.array_sort(F.array("author", "mentioned"))
    links = edges.where("author <> mentioned").select(pair[0].alias("a"), pair[1].alias("b")).distinct()
    links = _stored(links, f"{folder}/links")
    ends = links.select(F.explode(F.array("a", "b")).alias("name"))
    counts = ends.groupBy("name").agg(F.count(F.lit(1)).alias("neighbours"))
    # Numbered in sorted order, so the greater number has more neighbours.
    ordered = counts.orderBy("neighbours", "name").withColumn("id", F.monotonically_increasing_id())
    degrees = _stored(ordered, f"{folder}/degrees")

    numbers = [degrees.select(F.col("name").alias(end), F.col("id").alias(f"id_{end}")) for end in ("a", "b")]
    numbered = links.join(numbers[0], "a").join(numbers[1], "b")
    directed = _stored(numbered.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")), f"{folder}/directed")

    colours = math.ceil(math.sqrt(3 * directed.count() / GROUP)) or 1
    a, b = (F.pmod(F.xxhash64(end), F.lit(colours)).cast("int") for end in ("a", "b"))
    any_colour = F.col("colour")
    sides = F.array(
        *(
            F.struct(F.lit(side).alias("side"), *(c.alias(k) for k, c in zip(("low", "mid", "high"), group)))
            for side, group in enumerate([(a, b, any_colour), (a, any_colour, b), (any_colour, a, b)])
        )
    )
    dealt = directed.withColumn("colour", F.explode(F.array(*map(F.lit, range(colours))))).select("a", "b", F.inline(sides))
    found = dealt.groupBy("low", "mid", "high").applyInPandas(_triangles_in_group, "id bigint, triangles bigint")
    triangles = found.groupBy("id").agg(F.sum("triangles").alias("triangles"))
    names = edges.select(F.explode(F.array("author", "mentioned")).alias("name")).distinct()
    counted = names.join(degrees.join(triangles, "id", "left"), "name", "left").na.fill(0, ["neighbours", "triangles"])
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counted.select("name", "neighbours", "triangles", F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).alias("clustering"))


def attention_scores(edges: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 4e-4) -> DataFrame:
    """Score names by the attention they draw: name, score; scores sum to 1.

    ``edges`` holds (author, mentioned, mentions).  A name passes ``damping`` of
    its score to the other names it mentions, in proportion to mentions, and one
    that mentions nobody else passes it to all names alike.

    What goes to all names alike only scales the solution.  So each name starts
    with 1, passes on what it last received, and the sums are scaled at the end.
    If no name receives more than r < 1 times what it received a round earlier,
    that holds for all later rounds, and what is still to come stays below
    r / (1 - r) times the last round.  Alternatively, all names together receive at
    most ``damping`` times the round before.  The rounds stop once either bound
    puts every score within ``tolerance`` of its final value.
    """
    others = edges.where(F.col("author") != F.col("mentioned"))
    totals = others.groupBy("author").agg(F.sum("mentions").alias("total"))
    shares = _stored(
        others.join(totals, "author").select(
            F.col("author").alias("name"), "mentioned", (F.lit(damping) * F.col("mentions") / F.col("total")).alias("share")
        ),
        f"{folder}/shares",
    )
    names = edges.select(F.col("author").alias("name")).unionByName(edges.select(F.col("mentioned").alias("name"))).distinct()
    one, none = F.lit(1.0), F.lit(0.0)
    scores = _stored(names.select("name", one.alias("score"), one.alias("got"), one.alias("got_before")), f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        passed = scores.where("got > 0").join(shares, "name").select(
            F.col("mentioned").alias("name"), none.alias("score"), (F.col("got") * F.col("share")).alias("got"), none.alias("got_before")
        )
        kept = scores.select("name", "score", none.alias("got"), F.col("got").alias("got_before"))
        summed = kept.unionByName(passed).groupBy("name").agg(*(F.sum(c).alias(c) for c in ("score", "got", "got_before")))
        scores = _stored(summed.withColumn("score", F.col("score") + F.col("got")), f"{folder}/{turn}")
        ratio = F.when(F.col("got") > 0, F.when(F.col("got_before") > 0, F.col("got") / F.col("got_before")).otherwise(one))
        seen = scores.agg(
            F.max(ratio).alias("ratio"), F.max(F.col("got") / F.col("score")).alias("change"), F.sum("got").alias("got"), F.sum("score").alias("sum")
        ).first()
        if not seen["got"]:
            break
        by_name = seen["ratio"] < 1 and seen["change"] * seen["ratio"] / (1 - seen["ratio"]) <= tolerance
        if by_name or seen["got"] * damping / (1 - damping) <= tolerance:
            break
    return scores.select("name", (F.col("score") / F.lit(seen["sum"])).alias("score"))
