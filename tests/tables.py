"""Building small data folders in the tables' layout for golden-case tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from tagstream.sources.feed import ENVELOPE_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def envelope_rows(values, topic: str, start_offset: int = 0, partition: int = 0, step: float = 0.5):
    """Records for ``values`` (bytes, str or None) at 0.5 s apart unless a (seconds, value) pair is given."""
    rows = []
    for i, v in enumerate(values):
        seconds = i * step
        if isinstance(v, tuple):
            seconds, v = v
        if isinstance(v, str):
            v = v.encode("utf-8")
        rows.append((None, v, topic, partition, start_offset + i, at(seconds), 0))
    return rows


def write_feed(spark: SparkSession, path: str, rows) -> None:
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def data_folder(
    spark: SparkSession,
    text_rows=(),
    tweet_rows=(),
    corpus=(),
    roster=("Orla", "Bexley", "Tamsin", "Corvin", "Ilka", "Wendel"),
    seed=(("hello", 1), ("world", 1)),
) -> str:
    """A fresh folder holding the five project tables built from the given rows."""
    folder = tempfile.mkdtemp(prefix="tagstream-tables-")
    write_feed(spark, os.path.join(folder, "text_feed.parquet"), list(text_rows))
    write_feed(spark, os.path.join(folder, "tweet_feed.parquet"), list(tweet_rows))
    spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(corpus)], "line_id bigint, value string"
    ).coalesce(1).write.parquet(os.path.join(folder, "corpus_lines.parquet"))
    spark.createDataFrame([(n,) for n in roster], "name string").coalesce(1).write.parquet(
        os.path.join(folder, "roster.parquet")
    )
    spark.createDataFrame(list(seed), "token string, n bigint").coalesce(1).write.parquet(
        os.path.join(folder, "initial_counts.parquet")
    )
    return folder


def as_dict(df, key: str = "token", value: str = "n") -> dict:
    return {r[key]: r[value] for r in df.collect()}
