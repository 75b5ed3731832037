"""Archive audits: offset gaps, late records, per-minute volume.

Offsets are ordered within a topic partition, and one partition can hold a
large share of a topic.  So the ordered scans here never put a whole partition
into one task: offsets are cut into fixed-size blocks, each block is scanned on
its own, and a small per-block summary (one row per block) carries what crosses
block edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16  # offsets per block: bounds the rows one task orders


def _with_block(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))


def offset_gaps(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each topic partition.

    Gaps inside a block come from the next offset within the block; a gap
    across a block edge runs from a block's last offset to the next non-empty
    block's first.  Output: topic, partition, gap_start, gap_end.
    """
    offsets = _with_block(records.select("topic", "partition", "offset").distinct(), block)
    inner_w = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    inner = (
        offsets.select("topic", "partition", "offset", F.lead("offset").over(inner_w).alias("_next"))
        .where(F.col("_next") > F.col("offset") + 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    blocks = offsets.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    edge_w = Window.partitionBy("topic", "partition").orderBy("_block")
    edges = (
        blocks.select("topic", "partition", "_hi", F.lead("_lo").over(edge_w).alias("_next_lo"))
        .where(F.col("_next_lo") > F.col("_hi") + 1)
        .select("topic", "partition", (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(edges)


def late_records(records: DataFrame, allowed_lag_us: int, block: int = BLOCK) -> DataFrame:
    """Records whose timestamp is more than the allowed lag behind their high mark.

    The high mark of a record is the greatest timestamp among earlier offsets of
    its topic partition: the running maximum inside its block, combined with
    the maximum of all earlier blocks from the per-block summary.
    Output: topic, partition, offset, ts, lag_us.
    """
    recs = _with_block(
        records.select("topic", "partition", "offset", F.col("timestamp").alias("ts")).dropDuplicates(
            ["topic", "partition", "offset"]
        ),
        block,
    )
    inner_w = (
        Window.partitionBy("topic", "partition", "_block").orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = recs.withColumn("_mark_in", F.max("ts").over(inner_w))
    blocks = recs.groupBy("topic", "partition", "_block").agg(F.max("ts").alias("_block_max"))
    before_w = (
        Window.partitionBy("topic", "partition").orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = blocks.select("topic", "partition", "_block", F.max("_block_max").over(before_w).alias("_mark_before"))
    marked = within.join(prior, ["topic", "partition", "_block"]).withColumn(
        "_mark", F.greatest("_mark_in", "_mark_before")
    )
    lag = F.unix_micros("_mark") - F.unix_micros("ts")
    return marked.where(lag > allowed_lag_us).select("topic", "partition", "offset", "ts", lag.alias("lag_us"))


def volume_per_window(records: DataFrame, length: str = "60 seconds") -> DataFrame:
    """Records, payload bytes and null payloads per topic and window.

    ``records`` has columns topic, timestamp and size, the payload's bytes or null.
    """
    return (
        records.groupBy("topic", F.window("timestamp", length).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("payload_bytes"),
            F.count_if(F.col("size").isNull()).cast("bigint").alias("null_values"),
        )
        .select("topic", F.col("w.start").alias("window_start"), "records", "payload_bytes", "null_values")
    )
