"""Full-text search: a stored index of messages, and ranking by the words they share with a search.

The index has one row for each token and block of neighbouring records, listing the
records that hold the token.  Each row also tells how high the token can score there at
best, so blocks that cannot reach the best results are left out without being unpacked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import tokens

#: Offsets in a block.
BLOCK = 4096
#: Bytes of text that one task indexes, and uses of searched tokens that one task scores.
#: Both take far more memory than the shuffled bytes by which Spark would size the tasks.
TEXT_SHARE, USES_SHARE = 4_000_000, 250_000
#: How soon repeated tokens stop adding to the score, and how much long messages lose.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def build_index(messages: DataFrame, size: int = 0) -> DataFrame:
    """Index of ``messages`` (partition, offset, payload), in the order in which to store it.

    ``size`` tells about how many bytes of text they hold, which sets the number of tasks.

    Columns: token, partition, block, records, words (in those records), most (uses in one
    record), shortest (words of the shortest record) and entries, which hold each record's
    place in the block, uses n and length.  The null token stands for the messages
    themselves and has no entries.
    """
    words = messages.select("partition", "offset", tokens("payload").alias("words"))
    block = F.floor(F.col("offset") / BLOCK)
    uses = words.select(
        "partition",
        block.alias("block"),
        (F.col("offset") - block * BLOCK).cast("int").alias("place"),
        F.size("words").alias("length"),
        F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("token"),
    )
    # One shuffle serves both groupings and the order of the files.  A block bounds the
    # rows of a token that stay together, however frequent the token is.
    key = ["token", "partition", "block"]
    records = uses.repartitionByRange(size // TEXT_SHARE + 1, *key).groupBy(*key, "place", "length").agg(F.count("*").cast("int").alias("n"))
    entry = F.when(F.col("token").isNotNull(), F.struct("place", "n", "length"))
    return (
        records.groupBy(*key)
        .agg(
            F.count("*").alias("records"),
            F.sum("length").alias("words"),
            F.max("n").alias("most"),
            F.min("length").alias("shortest"),
            F.collect_list(entry).alias("entries"),
        )
        .sortWithinPartitions(*key)
    )


def _share(n: Column, length: Column, mean: float) -> Column:
    return (SATURATION + 1) * n / (n + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / mean))


def search_index(index: DataFrame, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The k best records for each search: search, rank, partition, offset, score (BM25).

    Scores closer than about one part in 10^9 are tied and go by partition and offset.
    """
    spark = index.sparkSession
    every = index.where("token is null").agg(F.sum("records").alias("n"), F.sum("words").alias("words")).first()
    if not every["n"]:
        return spark.createDataFrame([], "search string, rank int, partition int, offset bigint, score double")
    mean = every["words"] / every["n"]
    asked = sorted({(search, token) for search in searches for token in search.split(" ")})
    rows = index.where(F.col("token").isin(sorted({token for _, token in asked})))
    counts = {r["token"]: r["n"] for r in rows.groupBy("token").agg(F.sum("records").alias("n")).collect()}  # searched tokens only
    weighed = [(s, t, math.log(1 + (every["n"] - counts[t] + 0.5) / (counts[t] + 0.5))) for s, t in asked if t in counts]
    terms = F.broadcast(spark.createDataFrame(weighed, "search string, token string, weight double"))
    at = ["search", "partition", "block"]
    uses = sum(counts[t] for _, t, _ in weighed)
    hits = rows.join(terms, "token").repartition(uses // USES_SHARE + 1, *at)

    blocks = hits.groupBy(*at).agg(F.sum(F.col("weight") * _share(F.col("most"), F.col("shortest"), mean)).alias("bound"))

    def scores(chosen: DataFrame) -> DataFrame:
        found = hits.join(chosen, at, "left_semi").select("*", F.explode("entries").alias("entry"))
        score = F.col("weight") * _share(F.col("entry.n"), F.col("entry.length"), mean)
        # A block's rows are together already, so this grouping moves none.
        summed = found.groupBy(*at, F.col("entry.place").alias("place")).agg(F.sum(score).alias("score"))
        return summed.select("search", "partition", (F.col("block") * BLOCK + F.col("place")).alias("offset"), "score")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("search").orderBy(F.round(F.log2("score"), 9).desc(), "partition", "offset")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # The most promising blocks show what a result must reach; most others can't.
    promising = Window.partitionBy("search").orderBy(F.desc("bound"), "partition", "block")
    first = blocks.withColumn("_rank", F.row_number().over(promising)).where(F.col("_rank") <= k)
    reached = best(scores(first)).where(F.col("rank") == k).select("search", F.col("score").alias("least"))
    able = blocks.join(F.broadcast(reached), "search", "left").where(F.col("least").isNull() | (F.col("bound") >= F.col("least") * (1 - 1e-8)))
    return best(scores(able)).select("search", "rank", "partition", "offset", "score")
