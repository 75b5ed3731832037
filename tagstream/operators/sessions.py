"""Sessions: runs of events per key separated by more than a gap of silence.

Ordering all of a key's events in one task breaks down when one key (a busy
account) holds a large share of the data.  Events are therefore first cut into
short time chunks per key and sessionised inside each chunk; the resulting
segments are then stitched per key.  A key has at most a few segments per
chunk (segments inside a chunk are separated by more than the gap), so the
stitching step orders rows bounded by the key's time span, not its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    measures: dict[str, str],
    chunk_seconds: int = 60,
) -> DataFrame:
    """One row per session: key, session_start, session_end, events, and each measure summed.

    ``measures`` maps output names to numeric columns of ``events`` to sum.
    Events at most ``gap_seconds`` apart belong to the same session.
    """
    us = F.unix_micros(F.col(ts))
    chunked = events.select(
        key,
        F.col(ts).alias("_ts"),
        F.floor(us / F.lit(chunk_seconds * 1_000_000)).alias("_chunk"),
        *[F.col(src).alias(f"_m_{name}") for name, src in measures.items()],
    )
    gap_us = gap_seconds * 1_000_000
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_ts")
    flagged = chunked.withColumn(
        "_new",
        F.coalesce(
            (F.unix_micros("_ts") - F.unix_micros(F.lag("_ts").over(in_chunk)) > gap_us).cast("int"),
            F.lit(1),
        ),
    ).withColumn("_seg", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    segments = flagged.groupBy(key, "_chunk", "_seg").agg(
        F.min("_ts").alias("_start"),
        F.max("_ts").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        *[F.sum(f"_m_{name}").alias(f"_m_{name}") for name in measures],
    )
    per_key = Window.partitionBy(key).orderBy("_start", "_chunk", "_seg")
    stitched = segments.withColumn(
        "_new",
        F.coalesce(
            (F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(per_key)) > gap_us).cast("int"),
            F.lit(1),
        ),
    ).withColumn("_session", F.sum("_new").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy(key, "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").cast("bigint").alias("events"),
        *[F.sum(f"_m_{name}").cast("bigint").alias(name) for name in measures],
    ).drop("_session")
