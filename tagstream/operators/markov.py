"""Order-2 word chains: fitting, incremental updates and distributed sampling.

Words are maximal runs of characters other than space, tab, newline, carriage
return, form feed and vertical tab.  A line with words w1..wm is padded to
'', '', w1, ..., wm, '' and gives m + 1 transitions (word1, word2, next); the
empty string only marks start and end.  The model stays a distributed table of
transition counts and is never collected.

Sampling advances all walks together, one join with the model per step.  Each
walk draws an integer u uniformly below its context's total count, from a hash
of (seed, walk, try, step), and takes the transition whose cumulative count
range holds u.  To keep that join from pairing each walk with every successor
of its context, transitions are indexed by buckets of the cumulative range:
a walk looks up one bucket and meets at most a few candidate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Walk rows (walks x tries) that advance together; each step sends them to every task.
WALKS_AT_ONCE = 500_000

# Steps between two checkpoints of the walks.
STEPS_AT_ONCE = 4

# Both words of the context where walks rest once they have ended; no word holds a newline.
ENDED = "\n"

# Parts that the successors of a context are dealt over when their counts are added up.
CONTEXT_PARTS = 256

# Characters that separate words: space, tab, newline, carriage return, form feed, vertical tab.
WORD_PATTERN = r"[^ \t\n\r\f\x0B]+"


def line_words(text: Column | str) -> Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0)


def explode_transitions(lines: DataFrame, text: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per transition of each line: the ``keep`` columns, word1, word2, next."""
    words = lines.select(*keep, line_words(text).alias("w")).where(F.size("w") > 0)
    padded = words.select(*keep, F.concat(F.array(F.lit(""), F.lit("")), F.col("w"), F.array(F.lit(""))).alias("p"))
    triples = padded.select(
        *keep,
        F.explode(
            F.transform(
                F.slice("p", 1, F.size("p") - 2),
                lambda _, i: F.struct(
                    F.element_at("p", i + 1).alias("word1"),
                    F.element_at("p", i + 2).alias("word2"),
                    F.element_at("p", i + 3).alias("next"),
                ),
            )
        ).alias("t"),
    )
    return triples.select(*keep, "t.*")


def transition_text() -> Column:
    """word1, word2 and next with single spaces between them: the key to group and join transitions by.

    Words hold no space, so each transition has a text of its own, which begins with its
    context.  One text takes up far less of a shuffle than three columns do.
    """
    return F.concat_ws(" ", "word1", "word2", "next")


def transition_words(text: str) -> list[Column]:
    """The columns word1, word2 and next of a ``transition_text``."""
    word2 = F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    return [F.substring_index(text, " ", 1).alias("word1"), word2.alias("word2"), F.substring_index(text, " ", -1).alias("next")]


def transition_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each (word1, word2, next) over the lines: word1, word2, next, n."""
    counts = explode_transitions(lines, text).groupBy(transition_text().alias("transition")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*transition_words("transition"), "n")


def with_probability(counts: DataFrame) -> DataFrame:
    """Add probability = n / total n of the same (word1, word2) context.

    Every line passes through the start context.  Its total is summed in each task
    first and joined back, so its transitions never meet in one task.
    """
    known = counts.select(F.concat_ws(" ", "word1", "word2").alias("context"), "next", "n")
    totals = known.groupBy("context").agg(F.sum("n").alias("total"))
    return known.join(totals, "context").select(
        F.substring_index("context", " ", 1).alias("word1"), F.substring_index("context", " ", -1).alias("word2"), "next",
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("total")).cast("double").alias("probability"),
    )


def smoothed_probabilities(counts: DataFrame, wanted: DataFrame, discount: float = 0.75) -> DataFrame:
    """Probability of each transition in ``wanted`` (word1, word2, next), known to the chain or not.

    Output: word1, word2, next, probability, and their ``transition_text`` as ``transition``.

    Interpolated smoothing after Kneser and Ney, *Improved Backing-off for M-gram Language
    Modeling*, 1995.  Each known transition gives up ``discount`` of its count, and what a
    context saves goes to all words by a shorter context.  There a word counts by the
    different words it has followed, not by how often.  In every context the known words
    and one unknown word sum to 1.  ``counts`` is a transition table with column n.

    Hot contexts are summed in each task first, and each transition is looked up once,
    however often ``wanted`` holds it.
    """
    known = counts.select(transition_text().alias("transition"), F.col("n").alias("c3"))
    first_two, last_two = F.substring_index("transition", " ", 2), F.substring_index("transition", " ", -2)
    pairs = known.groupBy(last_two.alias("pair")).agg(F.count(F.lit(1)).alias("c2"))
    words = pairs.groupBy(F.substring_index("pair", " ", -1).alias("word")).agg(F.count(F.lit(1)).alias("c1"))
    all_words = words.agg(F.coalesce(F.sum("c1"), F.lit(0)).alias("t1"), F.count(F.lit(1)).alias("k1"))
    after_two = known.groupBy(first_two.alias("two")).agg(F.sum("c3").alias("t3"), F.count(F.lit(1)).alias("k3"))
    after_one = pairs.groupBy(F.substring_index("pair", " ", 1).alias("one")).agg(F.sum("c2").alias("t2"), F.count(F.lit(1)).alias("k2"))
    found = (
        wanted.select(transition_text().alias("transition")).distinct()
        .join(known, "transition", "left")
        .join(after_two, first_two == F.col("two"), "left")
        .join(pairs, last_two == F.col("pair"), "left")
        .join(after_one, F.substring_index(last_two, " ", 1) == F.col("one"), "left")
        .join(words, F.substring_index("transition", " ", -1) == F.col("word"), "left")
        .crossJoin(F.broadcast(all_words))  # one row
    )

    def mixed(count: str, total: Column, kinds: Column, shorter: Column) -> Column:
        own = F.greatest(F.coalesce(F.col(count), F.lit(0)) - F.lit(discount), F.lit(0.0))
        return F.when(total > 0, (own + discount * kinds * shorter) / total).otherwise(shorter)

    any_word = mixed("c1", F.col("t1"), F.col("k1"), 1 / (F.col("k1") + 1))
    by_one = mixed("c2", F.col("t2"), F.col("k2"), any_word)
    probability = mixed("c3", F.col("t3"), F.col("k3"), by_one)
    return found.select(*transition_words("transition"), probability.alias("probability"), "transition")


def merge_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sum two transition count tables by transition."""
    return (
        old.select("word1", "word2", "next", "n")
        .unionByName(new.select("word1", "word2", "next", "n"))
        .groupBy("word1", "word2", "next")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def sampling_index(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bucketed lookup table for sampling, and the start context's draw range.

    Index rows: word1, word2, bucket, next, lo, hi, next_total, next_width.
    A context with total T and S successors uses buckets of width
    ceil(T / S); a transition covering counts [lo, hi) is listed under every
    bucket it overlaps, about 3 S rows per context in all.  ``next_total`` and
    ``next_width`` describe the context the walk moves to.  One more row keeps
    ended walks where they are.
    """
    contexts = counts.groupBy("word1", "word2").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("succ")
    ).select(
        "word1", "word2", "total",
        F.greatest(F.lit(1), F.ceil(F.col("total") / F.col("succ"))).cast("bigint").alias("width"),
    )
    # Counts add up within parts of a context, after the sum of the parts before,
    # so no task has to order all successors of the start context.
    parted = counts.withColumn("part", F.pmod(F.xxhash64("next"), F.lit(CONTEXT_PARTS)))
    earlier = Window.partitionBy("word1", "word2").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parted.groupBy("word1", "word2", "part").agg(F.sum("n").alias("part_n"))
    before = sums.select("word1", "word2", "part", F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("before"))
    ordered = Window.partitionBy("word1", "word2", "part").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    cum = parted.withColumn("within", F.coalesce(F.sum("n").over(ordered), F.lit(0))).join(before, ["word1", "word2", "part"]).select(
        "word1", "word2", "next", "n", (F.col("before") + F.col("within")).alias("lo")
    ).join(contexts.select("word1", "word2", "width"), ["word1", "word2"])
    bucketed = cum.select(
        "word1", "word2", "next", "lo",
        (F.col("lo") + F.col("n")).alias("hi"),
        F.explode(
            F.sequence(
                F.floor(F.col("lo") / F.col("width")).cast("bigint"),
                F.floor((F.col("lo") + F.col("n") - 1) / F.col("width")).cast("bigint"),
            )
        ).alias("bucket"),
    )
    following = contexts.select(
        F.col("word1").alias("c1"), F.col("word2").alias("c2"),
        F.col("total").alias("next_total"), F.col("width").alias("next_width"),
    )
    index = bucketed.join(
        following,
        (F.col("word2") == F.col("c1")) & (F.col("next") == F.col("c2")),
        "left",
    ).select("word1", "word2", "bucket", "next", "lo", "hi", "next_total", "next_width")
    rest = counts.sparkSession.range(1).select(
        F.lit(ENDED).alias("word1"), F.lit(ENDED).alias("word2"), F.lit(0).cast("bigint").alias("bucket"), F.lit("").alias("next"),
        *(F.lit(n).cast("bigint").alias(c) for c, n in (("lo", 0), ("hi", 1), ("next_total", 1), ("next_width", 1))),
    )
    index = index.unionByName(rest)
    start = following.where((F.col("c1") == "") & (F.col("c2") == "")).select("next_total", "next_width")
    return index, start


def _draw(seed: int) -> Column:
    h = F.xxhash64(F.lit(seed), F.col("walk"), F.col("try"), F.col("step"))
    return F.pmod(h, F.col("total"))


def sample_walks(
    index: DataFrame,
    start: DataFrame,
    walk_count: int,
    limit: int,
    tries: int,
    seed: int,
) -> DataFrame:
    """Advance every (walk, try) from the start context until it ends or outgrows ``limit``.

    Walks are numbered 0..walk_count-1.  All tries run at once, so retries add
    rows, not rounds.  Returns walk, try and text of every try that ended
    within the limit.  More walks than ``WALKS_AT_ONCE`` holds go in groups, one
    after the other, so a step never broadcasts more.  The walks are checkpointed
    every few steps, which cuts the plan's lineage and bounds what a lost executor
    costs.
    """
    group = max(1, WALKS_AT_ONCE // tries)
    done = _sample_group(index, start, 0, min(group, walk_count), limit, tries, seed)
    for begin in range(group, walk_count, group):
        done = done.unionByName(_sample_group(index, start, begin, min(begin + group, walk_count), limit, tries, seed))
    return done


def _sample_group(index: DataFrame, start: DataFrame, begin: int, end: int, limit: int, tries: int, seed: int) -> DataFrame:
    """Advance walks ``begin`` to ``end`` together."""
    spark = index.sparkSession
    first = start.first()
    if first is None:
        return spark.createDataFrame([], "walk bigint, try int, text string")
    state = spark.range(begin * tries, end * tries).select(
        (F.col("id") / tries).cast("bigint").alias("walk"),
        F.pmod(F.col("id"), F.lit(tries)).cast("int").alias("try"),
        F.lit("").alias("w1"),
        F.lit("").alias("w2"),
        F.lit(first["next_total"]).cast("bigint").alias("total"),
        F.lit(first["next_width"]).cast("bigint").alias("width"),
        F.array().cast("array<string>").alias("words"),
        F.lit(-1).cast("int").alias("length"),
        F.lit(0).alias("step"),
    )
    parts = spark.sparkContext.defaultParallelism
    finished = []
    max_steps = limit // 2 + 2
    for _ in range(0, max_steps, STEPS_AT_ONCE):
        for _ in range(STEPS_AT_ONCE):
            state = _advance(state, index, limit, seed)
        state = state.coalesce(parts).checkpoint()
        ended = F.col("w1") == ENDED
        finished.append(state.where(ended))
        state = state.where(~ended)
        if state.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("walk", "try", F.array_join("words", " ").alias("text"))


def _advance(state: DataFrame, index: DataFrame, limit: int, seed: int) -> DataFrame:
    """Move every walk by one word, and drop those that outgrow ``limit``.

    The step number is a column, not a constant, so that all steps share their compiled code.
    """
    drawn = state.withColumn("u", _draw(seed))
    drawn = drawn.withColumn("slot", F.floor(F.col("u") / F.col("width")))
    # The group's size bounds what is sent; the index stays where it is.
    moved = F.broadcast(drawn).join(index, F.expr("w1 = word1 AND w2 = word2 AND slot = bucket AND u >= lo AND u < hi"))
    ends = F.col("next") == ""
    return moved.select(
        "walk", "try",
        F.when(ends, F.lit(ENDED)).otherwise(F.col("w2")).alias("w1"),
        F.when(ends, F.lit(ENDED)).otherwise(F.col("next")).alias("w2"),
        F.when(ends, F.lit(1)).otherwise(F.col("next_total")).alias("total"),
        F.when(ends, F.lit(1)).otherwise(F.col("next_width")).alias("width"),
        F.when(ends, F.col("words")).otherwise(F.concat("words", F.array("next"))).alias("words"),
        F.when(ends, F.col("length")).otherwise(F.col("length") + F.length("next") + 1).cast("int").alias("length"),
        (F.col("step") + 1).alias("step"),
    ).where(F.col("length") <= limit)


def first_fitting(done: DataFrame) -> DataFrame:
    """Per walk, the text of its earliest try that ended within the limit."""
    return done.groupBy("walk").agg(F.min_by("text", "try").alias("text"))
