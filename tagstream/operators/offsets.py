"""Ranges of record offsets: which records of a topic partition have been seen.

A range is a run of consecutive offsets, with the number of rows that held them, copies
included.  Their number follows the gaps in a topic, not its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets handled together.  It bounds what one task sorts, however long a partition is.
BLOCK = 65_536
RANGE_SCHEMA = "topic string, partition int, range_start bigint, range_end bigint, rows bigint"


def _block(offset) -> F.Column:
    return F.floor(offset / BLOCK)


def offset_ranges(records: DataFrame) -> DataFrame:
    """Ranges of the offsets in ``records``; those that touch only at a block's edge stay apart."""
    block = _block(F.col("offset"))
    # Within a run of offsets, offset and rank grow together.
    rank = F.dense_rank().over(Window.partitionBy("topic", "partition", "block").orderBy("offset"))
    return (
        records.select("topic", "partition", "offset", block.alias("block"))
        .withColumn("run", F.col("offset") - rank)
        .groupBy("topic", "partition", "block", "run")
        .agg(F.min("offset").alias("range_start"), F.max("offset").alias("range_end"), F.count(F.lit(1)).alias("rows"))
        .drop("block", "run")
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch, and add up their rows."""
    order = Window.partitionBy("topic", "partition").orderBy("range_start")
    reached = F.max("range_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("range_start") <= reached + 1, 0).otherwise(1)
    return (
        ranges.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("topic", "partition", "run")
        .agg(F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end"), F.sum("rows").alias("rows"))
        .drop("run")
    )


def unseen_records(records: DataFrame, ranges: DataFrame, own: DataFrame | None = None) -> DataFrame:
    """One row for each record of ``records`` whose offset lies in none of ``ranges``.

    Records and ranges are sorted together, block by block, so each record is compared
    with its neighbours only.  Of the ranges, only the blocks that ``records`` reach count.
    How far they reach is read from ``own``, their ``offset_ranges``, if the caller has them.
    """
    place = ["topic", "partition"]
    own = offset_ranges(records) if own is None else own
    reach = own.groupBy(*place).agg(F.min("range_start").alias("first"), F.max("range_end").alias("last"))
    near = ranges.join(reach, place).where("range_start <= last and range_end >= first")
    blocks = F.sequence(_block(F.greatest("range_start", "first")), _block(F.least("range_end", "last")))
    marks = near.select(*place, "range_start", "range_end", F.explode(blocks).alias("block")).select(
        *place, "block", F.greatest("range_start", F.col("block") * BLOCK).alias("offset"), F.col("range_end").alias("until")
    )
    rows = records.select(*place, _block(F.col("offset")).alias("block"), "offset", F.struct("*").alias("record"))
    # At one offset a range comes before the records, so these find it among the rows passed.
    order = Window.partitionBy(*place, "block").orderBy("offset", F.col("until").isNull())
    earlier = F.lag(F.when(F.col("until").isNull(), F.col("offset"))).over(order)
    passed = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        rows.unionByName(marks, allowMissingColumns=True)
        .select("record", "offset", "until", earlier.alias("earlier"), passed.alias("passed"))
        .where("until is null and (passed is null or passed < offset) and (earlier is null or earlier < offset)")
        .select("record.*")
    )
