"""Leaderboards of several topics together, and a board of the hashtags in use now."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.text import HASHTAG, has_marker, tokens
from tagstream.operators.decay import era_weights, fading_top_k
from tagstream.plans.signed import author_leaderboard
from tagstream.plans.topic_counts import running_leaderboard, topic_messages
from tagstream.plans.tweets import top_status_hashtags
from tagstream.sources.feed import KafkaTopics
from tagstream.sources.tables import PLAIN_TOPIC
from tagstream.streaming.runner import SnapshotSink, latest_batch, run_stream
from tagstream.streaming.schedule import RunningJob, keep_running
from tagstream.workspace import new_run_dir


def topic_boards(
    spark: SparkSession, data_dir: str, run_dir: str, user: str = "orla", k: int = 10, source: KafkaTopics | None = None, preview: int = 10
) -> DataFrame:
    """Take in what has arrived, print each board, and return all: board, rank, token, n.

    The boards are ``hashtags`` of the plain topic, ``author_words`` of one roster
    author and ``tweet_hashtags`` of usable statuses.  Records come from the archives
    in ``data_dir`` or from the broker ``source``; the roster is always read from
    ``data_dir``.  Each board resumes from its own checkpoint under ``run_dir``.
    """
    boards = {
        "hashtags": running_leaderboard(spark, data_dir, HASHTAG, k, run_dir=f"{run_dir}/hashtags", feed_path=source),
        "author_words": author_leaderboard(spark, data_dir, user, k=k, run_dir=f"{run_dir}/author_words", feed_path=source, preview=0),
        "tweet_hashtags": top_status_hashtags(spark, source or data_dir, k, run_dir=f"{run_dir}/tweet_hashtags").toDF("rank", "token", "n"),
    }
    print(f"--- {datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S} UTC")
    result = None
    for name, board in boards.items():
        print(name, *(tuple(row) for row in board.orderBy("rank").limit(preview).collect()), sep="\n  ", flush=True)
        named = board.select(F.lit(name).alias("board"), "rank", "token", "n")
        result = named if result is None else result.unionByName(named)
    return result


def start_topic_boards(spark: SparkSession, data_dir: str, run_dir: str | None = None, every: float = 10.0, **options) -> RunningJob:
    """Refresh all boards every ``every`` seconds until the returned job is stopped."""
    return keep_running(topic_boards, spark, data_dir, run_dir or new_run_dir(spark, "topic_boards"), every, **options)


def live_topic_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the boards until every record there is has been read, stop them, and return the result."""
    job = start_topic_boards(spark, data_dir)
    try:
        return job.wait_for_run()
    finally:
        job.stop()


def decaying_hashtag_board(
    spark: SparkSession,
    data_dir: str,
    half_life: timedelta = timedelta(minutes=10),
    k: int = 10,
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
    feed_path: str | KafkaTopics | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The hashtags in use now: rank, token, score.

    Each use counts half as much after every ``half_life``.  Now is the time of the newest
    message, with or without hashtags.  Late messages count by their own time.  The board
    is published every trigger, made from the one before and the hashtags used since: the
    others all fade alike, so none of them can overtake.
    """
    run = run_dir or new_run_dir(spark, "decaying_hashtag_board")
    msgs = topic_messages(spark, data_dir, topic, stream=True, feed_path=feed_path, max_files_per_trigger=max_files_per_trigger)
    hashtags = F.filter(tokens("payload"), lambda token: has_marker(token, HASHTAG))
    # The null token of every message carries the time on.
    uses = msgs.select("ts", F.explode(F.concat(hashtags, F.array(F.lit(None).cast("string")))).alias("token"))
    sink = SnapshotSink(f"{run}/board")

    def publish(batch: DataFrame, batch_id: int) -> None:
        now = batch.where("token is null").agg(F.max("newest")).first()[0]
        if now is None:
            return
        changed = batch.where("token is not null").select("token", "era", "weight")
        before = latest_batch(spark, sink.path, before=batch_id)
        if before is not None:
            changed = changed.unionByName(spark.read.parquet(f"{sink.path}/batch_id={before}").select("token", "era", "weight"))
        sink(fading_top_k(changed, now, half_life, k), batch_id)

    run_stream(era_weights(uses, half_life), f"{run}/checkpoint", publish, "update")
    board = sink.latest(spark)
    if board is None:
        return spark.createDataFrame([], "rank int, token string, score double")
    return board.select("rank", "token", "score")


DECAYING_HASHTAG_BOARD_SQL = """
WITH rec AS (
    SELECT "timestamp" AS ts, try(decode(value)) AS payload FROM text_feed WHERE topic = 'chatter'
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
msgs AS (SELECT epoch_us(ts) AS us, payload, max(epoch_us(ts)) OVER () AS now FROM rec WHERE payload IS NOT NULL),
uses AS (SELECT us, now, unnest(string_split(payload, ' ')) AS token FROM msgs WHERE us IS NOT NULL),
scores AS (SELECT token, sum(pow(2, (us - now) / 6e8)) AS score FROM uses WHERE contains(token, '#') GROUP BY token)
SELECT row_number() OVER (ORDER BY round(log2(score), 9) DESC, token)::INT AS rank, token, score
FROM scores QUALIFY rank <= 10
"""
