"""Spread rows over numbered shards by jump consistent hashing.

Lamping and Veach, *A Fast, Minimal Memory, Consistent Hash Algorithm*, 2014.  A key
walks up the shard numbers in ever longer jumps and stays at the last number below the
shard count.  No table of shards is kept, and when a shard is appended, a key either
stays or moves to the new one.

Everything here is made of built-in expressions, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.llm.rows import stored
from tagstream.sources.tables import read_table

#: Shards that a corpus is spread over by default.
SHARDS = 24
#: A key makes about ln(shards) jumps; more than this many have a chance below 1e-50.
MOST_JUMPS = 128

_STATE = "decimal(20,0)"  # holds every unsigned 64-bit number
_FACTOR = "2862933555777941757"  # multiplier of the algorithm's generator
_WORD = "18446744073709551616"  # 2 ** 64


def _number(digits: str) -> Column:
    return F.lit(digits).cast(f"decimal({len(digits)},0)")


def jump_hash(key: Column, shards: int) -> Column:
    """Struct of a 64-bit key's ``shard`` and its ``grown_shard`` with one shard more."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    unsigned = key.cast(_STATE) + F.when(key < 0, _number(_WORD)).otherwise(F.lit(0).cast(_STATE))
    start = F.struct(
        unsigned.cast(_STATE).alias("state"), F.lit(-1).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next")
    )

    def jump(walk: Column, _: Column) -> Column:
        state = ((walk["state"] * _number(_FACTOR) + F.lit(1)) % _number(_WORD)).cast(_STATE)
        draw = F.floor(state / F.lit(2**33)).cast("double") + 1
        longer = F.floor((walk["next"] + 1).cast("double") * (F.lit(2.0**31) / draw)).cast("bigint")
        return F.when(
            walk["next"] < shards, F.struct(state.alias("state"), walk["next"].alias("at"), longer.alias("next"))
        ).otherwise(walk)

    def last(walk: Column) -> Column:
        grown = F.when(walk["next"] == shards, F.lit(shards)).otherwise(walk["at"])
        return F.struct(walk["at"].cast("int").alias("shard"), grown.cast("int").alias("grown_shard"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump, last)


def shard_rows(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with columns shard, slot and grown_shard, which replace any of those names.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard`` is where
    the row belongs once there is one shard more.  Rows with equal keys share a shard,
    null keys too, and each row has a slot of its own.  An empty table stays empty.

    The rows are stored once and shuffled once, so pass only columns that are needed.
    They are numbered within the task that read them, and a shard's tasks follow one
    another; no task therefore sorts more than one input split, however full a shard is.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    placed = stored(
        rows.select(
            F.struct("*").alias("row"),
            jump_hash(F.xxhash64(key), shards).alias("to"),
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    shard = F.col("to.shard").alias("shard")
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(shard, "task").count()
    before = counts.select("shard", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("place")) - 1
    return (
        placed.select("row", shard, "to.grown_shard", "task", "place")
        .withColumn("within", within)
        .join(before, ["shard", "task"])
        .select("row.*", "shard", (F.col("before") + F.col("within")).alias("slot"), "grown_shard")
    )


def write_shards(rows: DataFrame, key: str, path: str, shards: int = SHARDS, files: int = 1) -> None:
    """Write ``rows`` under ``path``, one folder ``shard=<n>`` for each shard, of about ``files`` files.

    Without a shuffle every task would write a file into every shard.  Raise ``files``
    so that one file's rows fit a task.
    """
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(files))
    (
        rows.withColumn("shard", jump_hash(F.xxhash64(key), shards)["shard"])
        .withColumn("_file", spread)
        .repartition(shards * files, "shard", "_file")
        .drop("_file")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark, data_dir: str) -> DataFrame:
    """Shard and slot of every document, by its id, with the size and checksum of its text.

    The size is that of the text in UTF-8 and 8 bytes for the id; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shard_rows(sizes, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
