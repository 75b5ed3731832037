"""Word, hashtag and mention counts over a plain message topic.

Streaming jobs subscribe to the topic, drop copies of a record by its
coordinates, decode the payload and keep their totals in checkpointed state.
Each takes the data folder (holding the topic archive ``text_feed``) and
returns its current result as a batch DataFrame; ``run_dir`` names the folder
holding its checkpoint and output tables, so a second call with the same
folder resumes the job instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.text import HASHTAG, MENTION
from tagstream.functions.text import tokens as tokens_of
from tagstream.operators.counts import (
    count_order,
    count_tokens,
    explode_tokens,
    rank_all,
    seeded_totals,
    sliding_token_counts,
    top_k,
    top_k_per_group,
    windowed_token_counts,
    with_previous_window,
)
from tagstream.sources.feed import RECORD_KEY, KafkaTopics, decoded_messages, distinct_records, read_feed, stream_feed
from tagstream.sources.publish import as_records, publish
from tagstream.sources.tables import PLAIN_TOPIC, TEXT_FEED, table_path
from tagstream.streaming.ledger import OffsetLedger
from tagstream.streaming.runner import (
    ChangelogSink,
    LeaderboardSink,
    PerTriggerSink,
    SnapshotSink,
    run_append,
    run_stream,
)
from tagstream.workspace import ensure_checkpoint_dir, new_run_dir

DEFAULT_SEED = {"hello": 1, "world": 1}


def topic_messages(
    spark: SparkSession,
    data_dir: str,
    topic: str = PLAIN_TOPIC,
    stream: bool = False,
    feed_path: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
    marker: str | None = None,
) -> DataFrame:
    """Distinct, readable records of ``topic`` as (ts, payload).

    ``feed_path`` reads another archive (file, folder or glob) of the topic
    than the data folder's ``text_feed``; ``max_files_per_trigger`` caps how
    many new archive files one micro-batch takes.  On a stream, ``lateness``
    (for example ``"30 minutes"``) sets a watermark on the record time: state
    older than the newest record minus ``lateness`` is evicted and records that
    late are dropped.  With a ``marker`` only messages containing it are kept;
    a copy carries its record's payload, so they are dropped before copies are
    removed, which shrinks the copy-removal state and shuffle to the messages
    that matter.
    """
    path = feed_path or table_path(data_dir, TEXT_FEED)
    if stream:
        feed = stream_feed(spark, path, topic, max_files_per_trigger)
    else:
        feed = read_feed(spark, path, topic)
    msgs = decoded_messages(feed, keep=("topic", "partition", "offset", "timestamp"))
    wanted = F.lit(True) if marker is None else F.col("payload").contains(marker)
    if stream and lateness:
        # All messages move the watermark.  Naming its column keeps the filter behind it.
        unique = msgs.withWatermark("ts", lateness).where(wanted | F.col("ts").isNull()).dropDuplicatesWithinWatermark(list(RECORD_KEY))
    else:
        unique = distinct_records(msgs.where(wanted), time_col="ts")
    return unique.select("ts", "payload")


def _run_dir(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, job)


# ---------------------------------------------------------------- windows


def windowed_counts(
    spark: SparkSession,
    data_dir: str,
    marker: str | None,
    length: str,
    topic: str = PLAIN_TOPIC,
    preview: int = 10,
    run_dir: str | None = None,
    job: str = "windowed_counts",
    feed_path: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Streaming counts per tumbling window: window_start, token, n.

    Runs in update mode: each trigger writes only the (window, token) rows it
    changed, and a late record still lands in its own window.  Without
    ``lateness`` every window stays in state; with it, windows that closed
    more than ``lateness`` before the newest record are evicted.
    """
    run = _run_dir(spark, job, run_dir)
    msgs = topic_messages(spark, data_dir, topic, stream=True, feed_path=feed_path,
                          max_files_per_trigger=max_files_per_trigger, lateness=lateness, marker=marker)
    counts = windowed_token_counts(explode_tokens(msgs, "payload", marker, keep=["ts"]), length)
    sink = ChangelogSink(f"{run}/counts", ["window_start", "token"], preview=preview)
    run_stream(counts, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("window_start", "token", F.col("n").cast("bigint"))


def word_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every word per 10-second window of the plain topic."""
    return windowed_counts(spark, data_dir, None, "10 seconds", run_dir=run_dir, job="word_counts")


def hashtag_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hashtag tokens per 5-second window of the plain topic."""
    return windowed_counts(spark, data_dir, HASHTAG, "5 seconds", run_dir=run_dir, job="hashtag_counts")


def mention_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Mention tokens per 5-second window of the plain topic."""
    return windowed_counts(spark, data_dir, MENTION, "5 seconds", run_dir=run_dir, job="mention_counts")


def sliding_hashtag_counts(
    spark: SparkSession,
    data_dir: str,
    length: str = "60 seconds",
    slide: str = "10 seconds",
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
) -> DataFrame:
    """Hashtag counts over the last minute, refreshed every 10 seconds."""
    run = _run_dir(spark, "sliding_hashtag_counts", run_dir)
    msgs = topic_messages(spark, data_dir, topic, stream=True, marker=HASHTAG)
    counts = sliding_token_counts(explode_tokens(msgs, "payload", HASHTAG, keep=["ts"]), length, slide)
    sink = ChangelogSink(f"{run}/counts", ["window_start", "window_end", "token"])
    run_stream(counts, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("window_start", "window_end", "token", F.col("n").cast("bigint"))


def watermarked_hashtag_counts(
    spark: SparkSession,
    data_dir: str,
    length: str = "10 seconds",
    lateness: str = "1 minute",
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
) -> DataFrame:
    """Hashtag counts per window, each written once when the watermark passes its end.

    The watermark is the newest record time minus ``lateness``.

    State stays bounded: closed windows and the coordinates used to drop
    copies are evicted with the watermark, and records arriving after their
    window closed are dropped.  Windows still open when the input ends stay in
    state until newer records arrive.
    """
    run = _run_dir(spark, "watermarked_hashtag_counts", run_dir)
    # Copy removal sets the watermark on the record time, which the window
    # aggregation then uses for emitting and evicting windows.
    msgs = topic_messages(spark, data_dir, topic, stream=True, lateness=lateness, marker=HASHTAG)
    tok = explode_tokens(msgs, "payload", HASHTAG, keep=["ts"])
    counts = (
        tok.groupBy(F.window("ts", length).alias("w"), "token")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "token", "n")
    )
    run_append(counts, f"{run}/checkpoint", f"{run}/windows")
    return spark.read.schema(counts.schema).parquet(f"{run}/windows")


def per_trigger_counts(
    spark: SparkSession,
    data_dir: str,
    marker: str | None,
    topic: str = PLAIN_TOPIC,
    every: str = "10 seconds",
    until_caught_up: bool = True,
    max_files_per_trigger: int | None = None,
    preview: int = 10,
    run_dir: str | None = None,
    job: str = "per_trigger_counts",
    feed_path: str | None = None,
) -> DataFrame:
    """Counts of exactly the records each micro-batch received: batch_id, token, n.

    This is arrival-time counting: a record counts in the trigger that read
    it, whatever its timestamp.  Copies of a record are dropped across triggers
    by a ledger of the offsets taken in.
    """
    run = _run_dir(spark, job, run_dir)
    feed = stream_feed(spark, feed_path or table_path(data_dir, TEXT_FEED), topic, max_files_per_trigger)

    def per_batch(batch: DataFrame) -> DataFrame:
        return count_tokens(explode_tokens(decoded_messages(batch), "payload", marker))

    sink = PerTriggerSink(f"{run}/batches", per_batch, preview=preview)
    once_each = OffsetLedger(f"{run}/seen").once_each(sink)
    run_stream(feed, f"{run}/checkpoint", once_each, "append", until_caught_up=until_caught_up, every=every)
    return sink.all_batches(spark).select(F.col("batch_id").cast("bigint"), "token", F.col("n").cast("bigint"))


def per_trigger_word_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Word counts per micro-batch of 10 seconds, by arrival."""
    return per_trigger_counts(spark, data_dir, None, every="10 seconds", run_dir=run_dir, job="per_trigger_word_counts")


def per_trigger_hashtag_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hashtag counts per micro-batch of 5 seconds, by arrival."""
    return per_trigger_counts(spark, data_dir, HASHTAG, every="5 seconds", run_dir=run_dir, job="per_trigger_hashtag_counts")


# ---------------------------------------------------------------- running totals


def running_counts(
    spark: SparkSession,
    data_dir: str,
    marker: str | None,
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
    job: str = "running_counts",
    feed_path: str | None = None,
) -> DataFrame:
    """All-time totals per token, writing only changed totals each trigger."""
    run = _run_dir(spark, job, run_dir)
    msgs = topic_messages(spark, data_dir, topic, stream=True, feed_path=feed_path, marker=marker)
    totals = count_tokens(explode_tokens(msgs, "payload", marker))
    sink = ChangelogSink(f"{run}/totals", ["token"])
    run_stream(totals, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("token", F.col("n").cast("bigint"))


def running_hashtag_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """All-time totals of every hashtag token of the plain topic."""
    return running_counts(spark, data_dir, HASHTAG, run_dir=run_dir, job="running_hashtag_counts")


def running_mention_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """All-time totals of every mention token of the plain topic."""
    return running_counts(spark, data_dir, MENTION, run_dir=run_dir, job="running_mention_counts")


def running_word_counts(
    spark: SparkSession,
    data_dir: str,
    seed: dict[str, int] | None = None,
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
    feed_path: str | None = None,
) -> DataFrame:
    """All-time word totals started from seed counts, every total emitted each trigger.

    The seed never enters the streaming state: each trigger adds it to the
    complete totals as they are written, so it counts exactly once however
    often the job triggers or restarts.
    """
    seed = DEFAULT_SEED if seed is None else seed
    run = _run_dir(spark, "running_word_counts", run_dir)
    msgs = topic_messages(spark, data_dir, topic, stream=True, feed_path=feed_path)
    totals = count_tokens(explode_tokens(msgs, "payload"))
    seed_df = spark.createDataFrame(list(seed.items()), "token string, n bigint")
    sink = SnapshotSink(f"{run}/totals", lambda batch: seeded_totals(batch, seed_df), preview=10)
    run_stream(totals, f"{run}/checkpoint", sink, "complete")
    current = sink.latest(spark)
    if current is None:
        current = seed_df
    return current.select("token", F.col("n").cast("bigint"))


def seeded_token_totals(
    spark: SparkSession,
    data_dir: str,
    seed: DataFrame | None = None,
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
) -> DataFrame:
    """Upsert seed + all-time topic counts into a stored totals table.

    The table starts as the summed seed (written once, before the first
    trigger).  Each trigger upserts the changed tokens with their stream total
    plus their seed count; the seed join is planned by size, broadcast only
    when the seed table is known to be small.
    """
    from tagstream.sources.tables import seed_counts

    run = _run_dir(spark, "seeded_token_totals", run_dir)
    seed = seed if seed is not None else seed_counts(spark, data_dir)
    summed = seed.groupBy("token").agg(F.sum("n").cast("bigint").alias("seed_n"))
    sink = ChangelogSink(f"{run}/totals", ["token"])
    if sink._newest(spark) is None:
        sink(summed.select("token", F.col("seed_n").alias("n")), -1)
    msgs = topic_messages(spark, data_dir, topic, stream=True)
    totals = count_tokens(explode_tokens(msgs, "payload"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged = batch.join(summed, "token", "left").select(
            "token", (F.col("n") + F.coalesce(F.col("seed_n"), F.lit(0))).cast("bigint").alias("n")
        )
        sink(merged, batch_id)

    run_stream(totals, f"{run}/checkpoint", upsert, "update")
    return sink.current(spark).select("token", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- leaderboards


def running_leaderboard(
    spark: SparkSession,
    data_dir: str,
    marker: str | None,
    k: int = 10,
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
    job: str = "leaderboard",
    preview: int = 0,
    feed_path: str | KafkaTopics | None = None,
) -> DataFrame:
    """Running top k tokens (rank, token, n), published every trigger.

    Called again with the same ``run_dir`` it resumes from its checkpoint and
    counts only records it has not seen.
    """
    run = _run_dir(spark, job, run_dir)
    msgs = topic_messages(spark, data_dir, topic, stream=True, feed_path=feed_path, marker=marker)
    totals = count_tokens(explode_tokens(msgs, "payload", marker))
    sink = LeaderboardSink(f"{run}/board", k, preview=preview)
    run_stream(totals, f"{run}/checkpoint", sink, "update")
    board = sink.latest(spark)
    if board is None:
        board = spark.createDataFrame([], "rank int, token string, n bigint")
    return board.select(F.col("rank").cast("int"), "token", F.col("n").cast("bigint"))


def top_hashtags(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running top 10 hashtag tokens of the plain topic."""
    return running_leaderboard(spark, data_dir, HASHTAG, 10, run_dir=run_dir, job="top_hashtags", preview=10)


def top_mentions(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running top 10 mention tokens of the plain topic."""
    return running_leaderboard(spark, data_dir, MENTION, 10, run_dir=run_dir, job="top_mentions")


def top_words(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running top 10 tokens of the plain topic, the empty token included."""
    return running_leaderboard(spark, data_dir, None, 10, run_dir=run_dir, job="top_words")


def top_hashtags_batch(spark: SparkSession, data_dir: str, k: int = 10, topic: str = PLAIN_TOPIC) -> DataFrame:
    """The same leaderboard computed over the whole archive in one batch job."""
    msgs = topic_messages(spark, data_dir, topic, marker=HASHTAG)
    return top_k(count_tokens(explode_tokens(msgs, "payload", HASHTAG)), k).select(
        "rank", "token", F.col("n").cast("bigint")
    )


def ranked_hashtag_totals(spark: SparkSession, data_dir: str, topic: str = PLAIN_TOPIC) -> DataFrame:
    """Every hashtag with its position in the full ranking (no shared ranks)."""
    ensure_checkpoint_dir(spark)
    msgs = topic_messages(spark, data_dir, topic, marker=HASHTAG)
    totals = count_tokens(explode_tokens(msgs, "payload", HASHTAG))
    return rank_all(totals, count_order()).select(F.col("rank").cast("int"), "token", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- per-window rankings


def window_top(
    spark: SparkSession, data_dir: str, marker: str | None, length: str = "10 seconds", k: int = 10,
    topic: str = PLAIN_TOPIC,
) -> DataFrame:
    """Top k tokens of every window: window_start, rank, token, n."""
    msgs = topic_messages(spark, data_dir, topic, marker=marker)
    counts = windowed_token_counts(explode_tokens(msgs, "payload", marker, keep=["ts"]), length)
    return top_k_per_group(counts, ["window_start"], k).select(
        "window_start", "rank", "token", F.col("n").cast("bigint")
    )


def window_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most used hashtag tokens of every 10-second window."""
    return window_top(spark, data_dir, HASHTAG)


def window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most frequent tokens of every 10-second window."""
    return window_top(spark, data_dir, None)


def hashtag_window_change(spark: SparkSession, data_dir: str, seconds: int = 60, topic: str = PLAIN_TOPIC) -> DataFrame:
    """Per hashtag and minute: its count next to the previous minute's."""
    msgs = topic_messages(spark, data_dir, topic, marker=HASHTAG)
    tok = explode_tokens(msgs, "payload", HASHTAG, keep=["ts"])
    return with_previous_window(tok, seconds).select("window_start", "token", "n", "prev_n")


def hashtag_bursts(
    spark: SparkSession,
    data_dir: str,
    topic: str = PLAIN_TOPIC,
    seconds: int = 60,
    history: int = 10,
    target: str | KafkaTopics | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Minutes in which a hashtag jumps above its recent level: window_start, token, n, level.

    ``level`` is the mean count over the ``history`` windows before.  A burst exceeds
    it by three times its square root, the spread of chance arrivals at that level.
    Bursts are judged on all records so far and published as JSON to the topic
    ``hashtag_bursts``, in an archive folder or on a broker.  Resumed with the same
    ``run_dir``, only bursts that are new or whose numbers changed are published; one
    may be published twice if the job is stopped in between.
    """
    run = _run_dir(spark, "hashtag_bursts", run_dir)
    counts = windowed_counts(spark, data_dir, HASHTAG, f"{seconds} seconds", topic, preview=0, run_dir=run)
    recent = Window.partitionBy("token").orderBy(F.unix_seconds("window_start")).rangeBetween(-history * seconds, -1)
    levels = counts.withColumn("level", F.coalesce(F.sum("n").over(recent), F.lit(0)) / F.lit(history))
    levels.where(F.col("n") - F.col("level") >= 3 * F.sqrt(F.greatest("level", F.lit(1.0)))).write.mode("overwrite").parquet(f"{run}/bursts")
    bursts = spark.read.parquet(f"{run}/bursts")

    spark.createDataFrame([], "value string").write.mode("append").parquet(f"{run}/published")
    published = spark.read.schema("value string").parquet(f"{run}/published")
    alerts = bursts.select(F.to_json(F.struct(*bursts.columns)).alias("value")).join(published, "value", "left_anti")
    publish(as_records(alerts, "hashtag_bursts"), target or f"{run}/topic")
    alerts.write.mode("append").parquet(f"{run}/published")
    return bursts


# ---------------------------------------------------------------- building blocks as jobs


def message_tokens(
    spark: SparkSession, data_dir: str, marker: str | None = None, topic: str = PLAIN_TOPIC
) -> DataFrame:
    """One row per token of each message: partition, offset, position, token.

    ``position`` counts from 0 over all tokens of the message, so tokens left
    out by a marker keep their place.
    """
    feed = read_feed(spark, table_path(data_dir, TEXT_FEED), topic)
    msgs = decoded_messages(feed, keep=("topic", "partition", "offset", "timestamp"))
    if marker is not None:
        msgs = msgs.where(F.col("payload").contains(marker))
    msgs = distinct_records(msgs, time_col="ts")
    out = msgs.select("partition", "offset", F.posexplode(tokens_of("payload")).alias("position", "token"))
    if marker is not None:
        out = out.where(F.col("token").contains(marker))
    return out.select("partition", "offset", F.col("position").cast("int"), "token")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every plain message, in place."""
    return message_tokens(spark, data_dir)


def hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens containing '#' of every plain message, in place."""
    return message_tokens(spark, data_dir, HASHTAG)


def mention_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens containing '@' of every plain message, in place."""
    return message_tokens(spark, data_dir, MENTION)


def token_totals(spark: SparkSession, data_dir: str, topic: str = PLAIN_TOPIC) -> DataFrame:
    """All-time occurrences of every token of the plain topic, in one batch job."""
    msgs = topic_messages(spark, data_dir, topic)
    return count_tokens(explode_tokens(msgs, "payload")).select("token", F.col("n").cast("bigint"))


def ranked_word_totals(spark: SparkSession, data_dir: str, topic: str = PLAIN_TOPIC) -> DataFrame:
    """Every token with its position in the full ranking by count."""
    ensure_checkpoint_dir(spark)
    return rank_all(token_totals(spark, data_dir, topic), count_order()).select(F.col("rank").cast("int"), "token", "n")


def top_words_batch(spark: SparkSession, data_dir: str, k: int = 10, topic: str = PLAIN_TOPIC) -> DataFrame:
    """The k most frequent tokens of the plain topic, in one batch job."""
    return top_k(token_totals(spark, data_dir, topic), k).select("rank", "token", "n")


def windowed_word_counts(spark: SparkSession, data_dir: str, length: str = "10 seconds", topic: str = PLAIN_TOPIC) -> DataFrame:
    """Word counts per tumbling window over the whole archive, in one batch job."""
    msgs = topic_messages(spark, data_dir, topic)
    return windowed_token_counts(explode_tokens(msgs, "payload", keep=["ts"]), length).select(
        "window_start", "token", F.col("n").cast("bigint")
    )


def running_word_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming all-time totals of every token, without seed counts."""
    return running_counts(spark, data_dir, None, run_dir=run_dir, job="running_word_totals")


def resumed_word_totals(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the word totals stream, then start it again from its checkpoint.

    The second start finds every record already counted and must leave the
    totals as they are; the returned table is the one after the restart.
    """
    run = _run_dir(spark, "resumed_word_totals", run_dir)
    running_counts(spark, data_dir, None, run_dir=run, job="resumed_word_totals")
    return running_counts(spark, data_dir, None, run_dir=run, job="resumed_word_totals")


def stream_messages(spark: SparkSession, data_dir: str, topic: str = PLAIN_TOPIC, run_dir: str | None = None) -> DataFrame:
    """Subscribe to a topic and append each readable record once to a message table.

    Output: topic, partition, offset, ts, payload.
    """
    run = _run_dir(spark, "stream_messages", run_dir)
    feed = stream_feed(spark, table_path(data_dir, TEXT_FEED), topic)
    messages = PerTriggerSink(f"{run}/messages", lambda batch: decoded_messages(batch, keep=RECORD_KEY))
    run_stream(feed, f"{run}/checkpoint", OffsetLedger(f"{run}/seen").once_each(messages), "append")
    return messages.all_batches(spark).select(*RECORD_KEY, "ts", "payload")


def preview_word_counts(
    spark: SparkSession, data_dir: str, rows: int = 10, length: str = "10 seconds", topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
) -> DataFrame:
    """The first rows of each trigger's windowed word counts, as a console would show them.

    Returns batch_id, line (1..rows), window_start, token, n, taken in
    (window_start, token) order from the rows each trigger changed.
    """
    run = _run_dir(spark, "preview_word_counts", run_dir)
    msgs = topic_messages(spark, data_dir, topic, stream=True)
    counts = windowed_token_counts(explode_tokens(msgs, "payload", keep=["ts"]), length)
    order = [F.col("window_start").asc(), F.col("token").asc()]

    def first_rows(batch: DataFrame) -> DataFrame:
        head = batch.orderBy(*order).limit(rows)
        return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("line"), *batch.columns)

    sink = PerTriggerSink(f"{run}/preview", first_rows, preview=rows)
    run_stream(counts, f"{run}/checkpoint", sink, "update")
    return sink.all_batches(spark).select(
        F.col("batch_id").cast("bigint"), "line", "window_start", "token", F.col("n").cast("bigint")
    )


# ---------------------------------------------------------------- sketches


def approx_hashtag_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    support: float = 0.01,
    eps: float = 0.001,
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
) -> DataFrame:
    """Hashtags holding at least ``support`` of all hashtag uses, in bounded memory.

    Each trigger's hashtag counts update a Count-Min sketch of fixed size; the
    reported n is the sketch estimate, within eps * N above the true count.
    """
    from tagstream.operators.sketches import HeavyHitterSink

    run = _run_dir(spark, "approx_hashtag_heavy_hitters", run_dir)
    feed = stream_feed(spark, table_path(data_dir, TEXT_FEED), topic)
    sink = HeavyHitterSink(f"{run}/sketch", support, eps)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sink(count_tokens(explode_tokens(decoded_messages(batch), "payload", HASHTAG)), batch_id)

    run_stream(feed, f"{run}/checkpoint", OffsetLedger(f"{run}/seen").once_each(per_batch), "append")
    return sink.result(spark).select("token", F.col("n").cast("bigint"))


def approx_distinct_tokens_per_window(
    spark: SparkSession,
    data_dir: str,
    length: str = "60 seconds",
    lg_k: int = 14,
    topic: str = PLAIN_TOPIC,
    run_dir: str | None = None,
) -> DataFrame:
    """Per window: exact record count and a HyperLogLog estimate of distinct tokens.

    The sketch per window is exact while the window has few tokens and never
    grows past 2^lg_k registers; at lg_k = 14 the relative standard error is
    under 1%, so an estimate strays 5% from the exact count only at more than
    five standard errors.
    """
    run = _run_dir(spark, "approx_distinct_tokens_per_window", run_dir)
    msgs = topic_messages(spark, data_dir, topic, stream=True)
    tok = msgs.select("ts", F.posexplode(tokens_of("payload")).alias("pos", "token"))
    per_window = (
        tok.groupBy(F.window("ts", length).alias("w"))
        .agg(
            F.count_if(F.col("pos") == 0).cast("bigint").alias("records"),
            F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)), F.lit(1))
            .cast("bigint").alias("distinct_estimate"),
        )
        .select(F.col("w.start").alias("window_start"), "records", "distinct_estimate")
    )
    sink = ChangelogSink(f"{run}/windows", ["window_start"])
    run_stream(per_window, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("window_start", "records", "distinct_estimate")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the job of the same name returns, over the
# tables registered as views under their own names.

_PLAIN_TOKENS = """
rec AS (
    SELECT * FROM text_feed WHERE topic = 'chatter'
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
msgs AS (SELECT "timestamp" AS ts, try(decode(value)) AS payload FROM rec),
toks AS (SELECT ts, unnest(string_split(payload, ' ')) AS token FROM msgs WHERE payload IS NOT NULL)
"""


def _bucket(seconds: int) -> str:
    us = seconds * 1_000_000
    return f"to_timestamp((epoch_us(ts) // {us}) * {seconds})"


WORD_COUNTS_SQL = f"""
WITH {_PLAIN_TOKENS}
SELECT {_bucket(10)} AS window_start, token, count(*)::BIGINT AS n FROM toks GROUP BY ALL
"""

HASHTAG_COUNTS_SQL = f"""
WITH {_PLAIN_TOKENS}
SELECT {_bucket(5)} AS window_start, token, count(*)::BIGINT AS n
FROM toks WHERE contains(token, '#') GROUP BY ALL
"""

MENTION_COUNTS_SQL = f"""
WITH {_PLAIN_TOKENS}
SELECT {_bucket(5)} AS window_start, token, count(*)::BIGINT AS n
FROM toks WHERE contains(token, '@') GROUP BY ALL
"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH {_PLAIN_TOKENS},
c AS (
    SELECT token, count(*) AS n FROM toks GROUP BY token
    UNION ALL SELECT * FROM (VALUES ('hello', 1), ('world', 1)) AS seed(token, n)
)
SELECT token, sum(n)::BIGINT AS n FROM c GROUP BY token
"""

SEEDED_TOKEN_TOTALS_SQL = f"""
WITH {_PLAIN_TOKENS},
c AS (
    SELECT token, count(*) AS n FROM toks GROUP BY token
    UNION ALL SELECT token, n FROM initial_counts
)
SELECT token, sum(n)::BIGINT AS n FROM c GROUP BY token
"""

RUNNING_HASHTAG_COUNTS_SQL = f"""
WITH {_PLAIN_TOKENS}
SELECT token, count(*)::BIGINT AS n FROM toks WHERE contains(token, '#') GROUP BY token
"""

RUNNING_MENTION_COUNTS_SQL = f"""
WITH {_PLAIN_TOKENS}
SELECT token, count(*)::BIGINT AS n FROM toks WHERE contains(token, '@') GROUP BY token
"""


def _top(filter_sql: str, k: int | None) -> str:
    limit = f"QUALIFY rank <= {k}" if k else ""
    return f"""
WITH {_PLAIN_TOKENS},
c AS (SELECT token, count(*)::BIGINT AS n FROM toks {filter_sql} GROUP BY token)
SELECT (row_number() OVER (ORDER BY n DESC, token ASC))::INTEGER AS rank, token, n FROM c {limit}
"""


TOP_HASHTAGS_SQL = _top("WHERE contains(token, '#')", 10)
TOP_MENTIONS_SQL = _top("WHERE contains(token, '@')", 10)
TOP_WORDS_SQL = _top("", 10)
RANKED_HASHTAG_TOTALS_SQL = _top("WHERE contains(token, '#')", None)


def _window_top(filter_sql: str) -> str:
    return f"""
WITH {_PLAIN_TOKENS},
c AS (SELECT {_bucket(10)} AS window_start, token, count(*)::BIGINT AS n FROM toks {filter_sql} GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, token ASC))::INTEGER AS rank,
       token, n
FROM c QUALIFY rank <= 10
"""


WINDOW_TOP_HASHTAGS_SQL = _window_top("WHERE contains(token, '#')")
WINDOW_TOP_WORDS_SQL = _window_top("")

SLIDING_HASHTAG_COUNTS_SQL = f"""
WITH {_PLAIN_TOKENS},
w AS (
    SELECT {_bucket(10)} - to_seconds(10 * k) AS window_start, token
    FROM toks, range(6) AS r(k) WHERE contains(token, '#')
)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, token, count(*)::BIGINT AS n
FROM w GROUP BY ALL
"""

HASHTAG_WINDOW_CHANGE_SQL = f"""
WITH {_PLAIN_TOKENS},
c AS (SELECT {_bucket(60)} AS window_start, token, count(*)::BIGINT AS n FROM toks WHERE contains(token, '#') GROUP BY ALL)
SELECT c.window_start, c.token, c.n, coalesce(p.n, 0)::BIGINT AS prev_n
FROM c LEFT JOIN c AS p ON p.token = c.token AND p.window_start = c.window_start - INTERVAL 60 SECOND
"""

HASHTAG_BURSTS_SQL = f"""
WITH {_PLAIN_TOKENS},
c AS (SELECT epoch_us(ts) // 60000000 AS m, token, count(*)::BIGINT AS n FROM toks WHERE contains(token, '#') GROUP BY ALL),
l AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY token ORDER BY m RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING), 0) / 10 AS level FROM c
)
SELECT to_timestamp(m * 60) AS window_start, token, n, level FROM l WHERE n - level >= 3 * sqrt(greatest(level, 1))
"""

TOKENIZE_SQL = """
WITH rec AS (
    SELECT * FROM text_feed WHERE topic = 'chatter'
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
msgs AS (SELECT "partition", "offset", try(decode(value)) AS payload FROM rec)
SELECT "partition", "offset", (i - 1)::INTEGER AS position, string_split(payload, ' ')[i] AS token
FROM msgs, range(1, len(string_split(payload, ' ')) + 1) AS r(i)
WHERE payload IS NOT NULL
"""

HASHTAG_TOKENS_SQL = f"SELECT * FROM ({TOKENIZE_SQL}) WHERE contains(token, '#')"
MENTION_TOKENS_SQL = f"SELECT * FROM ({TOKENIZE_SQL}) WHERE contains(token, '@')"

TOKEN_TOTALS_SQL = f"""
WITH {_PLAIN_TOKENS}
SELECT token, count(*)::BIGINT AS n FROM toks GROUP BY token
"""

RANKED_WORD_TOTALS_SQL = _top("", None)
TOP_WORDS_BATCH_SQL = TOP_WORDS_SQL
WINDOWED_WORD_COUNTS_SQL = WORD_COUNTS_SQL

STREAM_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS ts, try(decode(value)) AS payload
FROM text_feed WHERE topic = 'chatter' AND try(decode(value)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

