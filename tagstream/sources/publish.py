"""Publishing text as keyless topic records, to a broker or to an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tagstream.sources.feed import ENVELOPE_SCHEMA, KafkaTopics

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def as_records(texts: DataFrame, topic: str, column: str = "value") -> DataFrame:
    """One keyless record per row: key NULL, value the UTF-8 bytes of ``column``, topic."""
    return texts.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(column).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(records: DataFrame, target: str | KafkaTopics) -> None:
    """Write records (key, value, topic) to a broker or append them to an archive.

    A broker assigns partitions, offsets and times itself.  An archive folder
    gets them here: each task writes one partition, and offsets continue after
    the highest offset that partition already holds, so records stay uniquely
    named across repeated publishes.
    """
    if isinstance(target, KafkaTopics):
        (
            records.select("key", "value", "topic")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .save()
        )
        return
    spark = records.sparkSession
    try:
        existing = spark.read.schema(ENVELOPE_SCHEMA).parquet(target)
        next_offset = existing.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_base"))
    except AnalysisException:
        next_offset = spark.createDataFrame([], "topic string, partition int, _base bigint")
    placed = records.select(
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_row"),
    )
    # One row per archive partition: bounded by the partition count.
    envelope = placed.join(F.broadcast(next_offset), ["topic", "partition"], "left").select(
        "key",
        "value",
        "topic",
        "partition",
        (F.coalesce("_base", F.lit(0)) + F.col("_row")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    envelope.write.mode("append").parquet(target)
