"""Table locations inside a data folder and small readers for the fixed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_FEED = "text_feed"
TWEET_FEED = "tweet_feed"
REPOST_FEED = "repost_feed"
CORPUS = "corpus_lines"
INITIAL_COUNTS = "initial_counts"
ROSTER = "roster"

PLAIN_TOPIC = "chatter"
SIGNED_TOPIC = "chatter_signed"
TWEET_TOPIC = "tweets"
REPOST_TOPIC = "reposts"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author roster: one ``name`` per row, as producers write it."""
    return read_table(spark, data_dir, ROSTER).select(F.col("name").cast("string"))


def seed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starting counts (token, n); a token listed twice is summed by the jobs."""
    return read_table(spark, data_dir, INITIAL_COUNTS).select("token", F.col("n").cast("bigint"))
