"""Topic records in the message-broker envelope, from an archive or a live broker.

A record is named by (topic, partition, offset).  Archives written by an
at-least-once sink may hold copies of a record; every job reads records through
``distinct_records`` so a copy is never counted twice.  Producer re-sends have
new offsets and stay separate records.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RECORD_KEY = ("topic", "partition", "offset")


@dataclass(frozen=True)
class KafkaTopics:
    """A live broker: bootstrap servers, per-trigger rate limit and read parallelism.

    ``min_partitions`` lets Spark split topic partitions into more tasks than
    the topic has partitions, without a shuffle.
    """

    bootstrap_servers: str
    max_offsets_per_trigger: int | None = None
    starting_offsets: str = "earliest"
    min_partitions: int | None = None


def _topic_list(topics: str | Iterable[str] | None) -> list[str] | None:
    if topics is None:
        return None
    if isinstance(topics, str):
        return [topics]
    return list(topics)


def _stream_path(path: str) -> str:
    """File streams need a folder or a glob; wrap a plain path's last character
    in a one-character class so a single archive file can be streamed too."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(
    spark: SparkSession,
    source: str | KafkaTopics,
    topics: str | Iterable[str] | None = None,
) -> DataFrame:
    """Batch read of topic records, from the earliest offset of every partition.

    ``source`` is a Parquet archive (file, folder or glob) in the envelope
    layout, or a ``KafkaTopics`` broker.  The topic filter reaches the Parquet
    scan as a pushed filter.
    """
    wanted = _topic_list(topics)
    if isinstance(source, KafkaTopics):
        if not wanted:
            raise ValueError("a broker read needs the topics to subscribe to")
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", ",".join(wanted))
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("minPartitions", source.min_partitions or spark.sparkContext.defaultParallelism)
            .load()
            .select(*ENVELOPE_SCHEMA.fieldNames())
        )
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(source)
    if wanted:
        df = df.where(F.col("topic").isin(wanted))
    return df


def stream_feed(
    spark: SparkSession,
    source: str | KafkaTopics,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to topic records as an unbounded stream.

    For a broker this is the Kafka source, from the earliest offsets on a first
    start and from the checkpoint afterwards.  Offline, a folder of envelope
    Parquet files is read as a file stream, each new file being new records.
    """
    wanted = _topic_list(topics)
    if isinstance(source, KafkaTopics):
        if not wanted:
            raise ValueError("a broker subscription needs topic names")
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", ",".join(wanted))
            .option("startingOffsets", source.starting_offsets)
            .option("failOnDataLoss", "true")
        )
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_offsets_per_trigger)
        if source.min_partitions:
            reader = reader.option("minPartitions", source.min_partitions)
        return reader.load().select(*ENVELOPE_SCHEMA.fieldNames())
    # By default, files a week older than the newest would be skipped without a word.
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(_stream_path(source))
    if wanted:
        df = df.where(F.col("topic").isin(wanted))
    return df


def heartbeats(spark: SparkSession, path: str) -> DataFrame:
    """Stream of the records that ``beat`` writes to ``path``; they have a time and nothing else.

    Joined to a quiet topic they move its watermark on, so that waiting times end.  A
    micro-batch takes in one at a time, as it still works with the watermark before it.
    The stream starts with a heartbeat of 1970.
    """
    beat(spark, path, datetime(1970, 1, 1, tzinfo=timezone.utc))
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", "36500d").option("maxFilesPerTrigger", 1)
    return reader.parquet(path)


def beat(spark: SparkSession, path: str, time: datetime) -> None:
    """Add a record with the timestamp ``time`` to the heartbeats under ``path``."""
    rows = [(None, None, None, None, None, time, None)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def distinct_records(df: DataFrame, horizon: str | None = None, time_col: str = "timestamp") -> DataFrame:
    """Keep one row per (topic, partition, offset).

    On a stream the seen coordinates live in checkpointed state.  With a
    ``horizon`` (for example ``"2 hours"``) that state is bounded: copies are
    recognised while their record time (``time_col``) lies within the horizon
    of the newest record seen, and records older than that are dropped as too
    late.  Without a horizon every coordinate is remembered, which is exact.
    """
    if df.isStreaming and horizon:
        return df.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark(
            list(RECORD_KEY)
        )
    return df.dropDuplicates(list(RECORD_KEY))


def utf8_payload(value: Column | str = "value") -> Column:
    """The record value as text, or NULL when it is null or not valid UTF-8."""
    col = F.col(value) if isinstance(value, str) else value
    return F.try_validate_utf8(col.cast("string"))


def decoded_messages(df: DataFrame, keep: Iterable[str] = ("timestamp",)) -> DataFrame:
    """Drop unreadable records and expose the payload text.

    Output columns: ``ts`` (the record timestamp), ``payload`` and the envelope
    columns named in ``keep`` other than the timestamp.
    """
    extra = [c for c in keep if c != "timestamp"]
    return (
        df.select(
            *extra,
            F.col("timestamp").alias("ts"),
            utf8_payload("value").alias("payload"),
        )
        .where(F.col("payload").isNotNull())
    )


def payload_failures(df: DataFrame) -> DataFrame:
    """Records whose value cannot be read as text: null or invalid UTF-8."""
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(utf8_payload("value").isNull(), F.lit("invalid_utf8"))
    )
    return (
        df.select(*RECORD_KEY, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def replay_topic(df: DataFrame) -> DataFrame:
    """Decoded payloads with their record coordinates (backfill view)."""
    return (
        df.select(
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("ts"),
            utf8_payload("value").alias("payload"),
        )
        .where(F.col("payload").isNotNull())
    )
