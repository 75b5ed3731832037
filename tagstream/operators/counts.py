"""Counting and ranking tokens: per window, all-time, seeded, and top-k.

All counts are occurrences, not messages.  Aggregations run as a partial
aggregate before the shuffle and a final one after it, so a popular token
costs one row per task on the wire, never one row per use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import has_marker, tokens


def explode_tokens(df: DataFrame, text: str, marker: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``text`` (named ``token``), optionally only marked ones.

    With a marker, messages that cannot hold one are dropped before the split,
    which the optimiser would not do by itself.
    """
    src = df
    if marker is not None:
        src = src.where(F.col(text).contains(marker))
    out = src.select(*keep, F.explode(tokens(text)).alias("token"))
    if marker is not None:
        out = out.where(has_marker("token", marker))
    return out


def count_tokens(tok: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per ``keys`` + token, as ``n`` (bigint)."""
    return tok.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


def windowed_token_counts(tok: DataFrame, length: str, ts: str = "ts") -> DataFrame:
    """Counts per tumbling window: window_start, token, n."""
    return (
        tok.groupBy(F.window(ts, length).alias("w"), "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "token", "n")
    )


def sliding_token_counts(tok: DataFrame, length: str, slide: str, ts: str = "ts") -> DataFrame:
    """Counts per sliding window: window_start, window_end, token, n."""
    return (
        tok.groupBy(F.window(ts, length, slide).alias("w"), "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "token",
            "n",
        )
    )


def with_previous_window(tok: DataFrame, seconds: int, ts: str = "ts") -> DataFrame:
    """Per window and token: n, and prev_n from the window just before.

    Each occurrence is counted in its own window and, as prev_n, in the next
    one, in a single aggregation; no join or per-token window is needed.
    """
    start = F.window(ts, f"{seconds} seconds").start
    shifted = tok.select(
        "token",
        F.explode(
            F.array(
                F.struct(start.alias("window_start"), F.lit(1).alias("cur")),
                F.struct(
                    (start + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_start"),
                    F.lit(0).alias("cur"),
                ),
            )
        ).alias("s"),
    )
    return (
        shifted.groupBy(F.col("s.window_start").alias("window_start"), "token")
        .agg(
            F.sum("s.cur").cast("bigint").alias("n"),
            F.sum(1 - F.col("s.cur")).cast("bigint").alias("prev_n"),
        )
        .where(F.col("n") > 0)
    )


def seeded_totals(counts: DataFrame, seed: DataFrame) -> DataFrame:
    """Add seed counts (token, n; repeated tokens summed) to counted totals.

    Seed tokens never seen keep their seed count.  A union and one aggregation
    replace a full outer join.
    """
    return (
        counts.select("token", "n")
        .unionByName(seed.select("token", F.col("n").cast("bigint").alias("n")))
        .groupBy("token")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def count_order(count_col: str = "n", key: str = "token") -> list[Column]:
    """Count descending, then key ascending by code point: a total order."""
    return [F.col(count_col).desc(), F.col(key).asc()]


def top_k(df: DataFrame, k: int, count_col: str = "n", key: str = "token") -> DataFrame:
    """The first k rows of the ranking, with ``rank`` 1..k.

    Planned as a per-task top-k followed by a merge of at most k rows per task.
    """
    order = count_order(count_col, key)
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    k: int,
    count_col: str = "n",
    key: str = "token",
) -> DataFrame:
    """The first k rows of each group's ranking, with ``rank``.

    ``row_number() <= k`` lets the planner keep only k rows per group in each
    task before the shuffle, so a group holding a third of all rows still sends
    at most k rows per task to the final ranking.
    """
    w = Window.partitionBy(*group).orderBy(*count_order(count_col, key))
    return (
        df.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )


def rank_all(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, 3... in a total order, without one-task windows.

    Rows are range-partitioned and sorted, each task's size is counted, and a
    task's first rank is the sum of the sizes before it.  The size table has one
    row per task, so broadcasting it is safe at any data size.  The sorted rows
    are checkpointed so the numbering is computed from one fixed layout.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    ).checkpoint()
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias(rank_col),
        *df.columns,
    )
