"""Jobs over the raw topic archives: replay, quarantine, copies, gaps, lateness, volume.

They read both archives (plain and signed topics in ``text_feed``, tweets in
``tweet_feed``) in the broker's record envelope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.archive_diff import record_differences
from tagstream.operators.feed_health import late_records as find_late
from tagstream.operators.feed_health import offset_gaps as find_gaps
from tagstream.operators.feed_health import volume_per_window
from tagstream.sources.feed import (
    ENVELOPE_SCHEMA,
    RECORD_KEY,
    KafkaTopics,
    distinct_records as drop_copies,
    payload_failures,
    read_feed,
    replay_topic,
    stream_feed,
    utf8_payload,
)
from tagstream.sources.publish import as_records, publish
from tagstream.sources.tables import CORPUS, SIGNED_TOPIC, TEXT_FEED, TWEET_FEED, read_table, table_path
from tagstream.streaming.ledger import OffsetLedger
from tagstream.streaming.runner import ChangelogSink, PerTriggerSink, run_stream
from tagstream.workspace import new_run_dir


def all_records(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    """Both archives as one record stream or table (copies not yet removed)."""
    paths = [table_path(data_dir, TEXT_FEED), table_path(data_dir, TWEET_FEED)]
    parts = [stream_feed(spark, p) if stream else read_feed(spark, p) for p in paths]
    return parts[0].unionByName(parts[1])


def topic_replay(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC) -> DataFrame:
    """Backfill: every readable record of ``topic`` from its earliest offset."""
    feed = read_feed(spark, table_path(data_dir, TEXT_FEED), topic)
    return replay_topic(drop_copies(feed))


def payload_quarantine(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quarantine table of records whose value is null or not valid UTF-8."""
    run = run_dir or new_run_dir(spark, "payload_quarantine")
    failures = drop_copies(payload_failures(all_records(spark, data_dir)))
    failures.write.mode("overwrite").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def distinct_records(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming removal of sink-written copies, appending each record once to a table."""
    run = run_dir or new_run_dir(spark, "distinct_records")
    records = PerTriggerSink(f"{run}/records")
    run_stream(all_records(spark, data_dir, stream=True), f"{run}/checkpoint", OffsetLedger(f"{run}/seen").once_each(records), "append")
    return records.all_batches(spark).select(*ENVELOPE_SCHEMA.fieldNames())


def duplicate_free_ranges(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, feed_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored ledger of the offsets taken in: topic, partition, range_start, range_end, copies.

    One row for each run of offsets without a gap; ``copies`` counts its rows beyond one
    for each record.  The records themselves are appended once each, without their
    payload, to the table ``records`` in ``run_dir``.  Called again with the same folder,
    the job goes on where it stopped.
    """
    run = run_dir or new_run_dir(spark, "duplicate_free_ranges")
    feed = stream_feed(spark, feed_path or table_path(data_dir, TEXT_FEED), max_files_per_trigger=max_files_per_trigger)
    ledger, records = OffsetLedger(f"{run}/seen"), PerTriggerSink(f"{run}/records")
    run_stream(feed.select(*RECORD_KEY, "timestamp"), f"{run}/checkpoint", ledger.once_each(records), "append")
    length = F.col("range_end") - F.col("range_start") + 1
    return ledger.ranges(spark).select("topic", "partition", "range_start", "range_end", (F.col("rows") - length).alias("copies"))


def archive_differences(spark: SparkSession, original: str | KafkaTopics, copy: str | KafkaTopics, run_dir: str | None = None) -> DataFrame:
    """Records that a copied archive lacks, adds or has changed: topic, partition, offset, difference."""
    run = run_dir or new_run_dir(spark, "archive_differences")
    return record_differences(read_feed(spark, original), read_feed(spark, copy), run)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset runs inside each topic partition."""
    return find_gaps(all_records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str, allowed_lag_seconds: int = 60) -> DataFrame:
    """Records more than the allowed lag behind the newest earlier offset of their partition."""
    return find_late(all_records(spark, data_dir), allowed_lag_seconds * 1_000_000)


def feed_volume(spark: SparkSession, data_dir: str, length: str = "60 seconds", run_dir: str | None = None) -> DataFrame:
    """Streaming records, payload bytes and null payloads per topic and minute."""
    run = run_dir or new_run_dir(spark, "feed_volume")
    # Sizes are taken first, so that no payload is shuffled to find the copies.
    sizes = all_records(spark, data_dir, stream=True).select(*RECORD_KEY, "timestamp", F.octet_length("value").alias("size"))
    volume = volume_per_window(drop_copies(sizes), length)
    sink = ChangelogSink(f"{run}/volume", ["topic", "window_start"])
    run_stream(volume, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select(
        "topic", "window_start",
        F.col("records").cast("bigint"), F.col("payload_bytes").cast("bigint"), F.col("null_values").cast("bigint"),
    )


def payload_length_quantiles(
    spark: SparkSession, data_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate payload length quantiles (in code points) per topic.

    ``percentile_approx`` keeps a bounded summary per topic and returns lengths
    that occur; its rank error is at most 1/accuracy of the topic's size.
    """
    payloads = drop_copies(all_records(spark, data_dir).select(
        *RECORD_KEY, F.length(utf8_payload("value")).alias("length")
    ).where(F.col("length").isNotNull()))
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_topic = payloads.groupBy("topic").agg(F.percentile_approx("length", qs, accuracy).alias("ls"))
    return per_topic.select(
        "topic",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("ls").alias("length"))).alias("z"),
    ).select("topic", F.col("z.q").cast("double").alias("q"), F.col("z.length").cast("bigint").alias("length"))


def topic_publish(
    spark: SparkSession, data_dir: str, topic: str = "corpus_replay", target: str | None = None
) -> DataFrame:
    """Publish every corpus line as one keyless record on ``topic``.

    Offline the topic is an archive folder (by default a fresh one under the
    checkpoint root).  Returns the records written: key, value, topic.
    """
    folder = target or f"{new_run_dir(spark, 'topic_publish')}/{topic}"
    records = as_records(read_table(spark, data_dir, CORPUS), topic)
    publish(records, folder)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(folder).select("key", "value", "topic")


def message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable record of every topic as text: topic, partition, offset, ts, payload."""
    return replay_topic(drop_copies(all_records(spark, data_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ALL = """
rec AS (
    SELECT * FROM (SELECT * FROM text_feed UNION ALL SELECT * FROM tweet_feed)
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)
"""

TOPIC_REPLAY_SQL = f"""
WITH {_ALL}
SELECT topic, "partition", "offset", "timestamp" AS ts, try(decode(value)) AS payload
FROM rec WHERE topic = 'chatter_signed' AND try(decode(value)) IS NOT NULL
"""

PAYLOAD_QUARANTINE_SQL = f"""
WITH {_ALL}
SELECT topic, "partition", "offset", CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS reason
FROM rec WHERE value IS NULL OR try(decode(value)) IS NULL
"""

DUPLICATE_FREE_RANGES_SQL = """
WITH offsets AS (
    SELECT topic, "partition", "offset", count(*) AS n FROM text_feed GROUP BY ALL
),
runs AS (
    SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM offsets
)
SELECT topic, "partition", min("offset"), max("offset"), (sum(n) - count(*))::BIGINT
FROM runs GROUP BY topic, "partition", run
"""

DISTINCT_RECORDS_SQL = f"""
WITH {_ALL}
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM rec
"""

OFFSET_GAPS_SQL = f"""
WITH {_ALL},
o AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM rec)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end FROM o WHERE nxt > "offset" + 1
"""

LATE_RECORDS_SQL = f"""
WITH {_ALL},
m AS (
    SELECT topic, "partition", "offset", "timestamp" AS ts,
           max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM rec
)
SELECT topic, "partition", "offset", ts, (epoch_us(mark) - epoch_us(ts))::BIGINT AS lag_us
FROM m WHERE epoch_us(mark) - epoch_us(ts) > 60000000
"""

FEED_VOLUME_SQL = f"""
WITH {_ALL}
SELECT topic, to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       count(*)::BIGINT AS records, coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values
FROM rec GROUP BY ALL
"""

TOPIC_PUBLISH_SQL = """
SELECT NULL::BLOB AS key, encode(value) AS value, 'corpus_replay' AS topic FROM corpus_lines
"""

MESSAGE_PAYLOADS_SQL = f"""
WITH {_ALL}
SELECT topic, "partition", "offset", "timestamp" AS ts, try(decode(value)) AS payload
FROM rec WHERE try(decode(value)) IS NOT NULL
"""

