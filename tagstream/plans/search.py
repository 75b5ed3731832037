"""Full-text search over the messages of a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.operators.search_index import build_index, search_index
from tagstream.sources.feed import decoded_messages, distinct_records, read_feed
from tagstream.sources.tables import PLAIN_TOPIC, TEXT_FEED, table_path
from tagstream.workspace import new_run_dir

SEARCHES = ("#quillmoot ust", "zo hu fa")


def store_message_index(spark: SparkSession, data_dir: str, path: str, topic: str = PLAIN_TOPIC) -> DataFrame:
    """Write the search index of a topic's archive to ``path`` and return it."""
    archive = read_feed(spark, table_path(data_dir, TEXT_FEED), topic)
    size = archive.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    readable = decoded_messages(archive, keep=("topic", "partition", "offset"))
    build_index(distinct_records(readable), size).write.parquet(path)
    return spark.read.parquet(path)


def message_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, k: int = 10) -> DataFrame:
    """The k messages that match each search best: search, rank, partition, offset, score."""
    index = store_message_index(spark, data_dir, f"{new_run_dir(spark, 'message_search')}/index")
    return search_index(index, searches, k)


MESSAGE_SEARCH_SQL = """
WITH rec AS (
    SELECT "partition", "offset", try(decode(value)) AS payload FROM text_feed WHERE topic = 'chatter'
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
msgs AS (SELECT "partition", "offset", string_split(payload, ' ') AS words FROM rec WHERE payload IS NOT NULL),
total AS (SELECT count(*) AS records, avg(len(words)) AS mean FROM msgs),
uses AS (
    SELECT "partition", "offset", token, count(*) AS f, any_value(l) AS l
    FROM (SELECT "partition", "offset", len(words) AS l, unnest(words) AS token FROM msgs) GROUP BY ALL
),
known AS (SELECT token, count(*) AS d FROM uses GROUP BY token),
asked AS (
    SELECT DISTINCT search, unnest(string_split(search, ' ')) AS token
    FROM (VALUES ('#quillmoot ust'), ('zo hu fa')) AS s(search)
),
scores AS (
    SELECT search, "partition", "offset",
        sum(ln(1 + (records - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))) AS score
    FROM asked JOIN known USING (token) JOIN uses USING (token), total GROUP BY ALL
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(log2(score), 9) DESC, "partition", "offset")::INT AS rank,
    "partition", "offset", score
FROM scores QUALIFY rank <= 10
"""
