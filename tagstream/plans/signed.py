"""Jobs over the signed topic, whose messages read ``<author>:<body>``.

The author is the text before the first colon, untrimmed; the body is the rest,
later colons included.  Authors are matched to the roster ignoring case but not
surrounding spaces, so 'ORLA' is Orla and ' Orla' is somebody else.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.text import HASHTAG, author_of, body_of, same_author, space_count
from tagstream.operators.counts import count_tokens, explode_tokens, top_k_per_group, windowed_token_counts
from tagstream.sources.feed import KafkaTopics, decoded_messages, distinct_records, heartbeats, read_feed, stream_feed
from tagstream.sources.tables import SIGNED_TOPIC, TEXT_FEED, roster_names, table_path
from tagstream.streaming.runner import ChangelogSink, LeaderboardSink, run_append, run_stream, run_to_end
from tagstream.workspace import new_run_dir


def _signed_copies(feed: DataFrame) -> DataFrame:
    """Readable signed rows with a colon, copies included: topic and the columns of ``signed_records``."""
    msgs = decoded_messages(feed, keep=("topic", "partition", "offset", "timestamp"))
    return msgs.where(F.col("payload").contains(":")).select(
        "topic", "partition", "offset", "ts", "payload",
        author_of("payload").alias("author"),
        body_of("payload").alias("body"),
    )


def signed_records(feed: DataFrame, user: str | None = None) -> DataFrame:
    """Distinct readable signed records with a colon: partition, offset, ts, payload, author, body.

    With a ``user`` only that author's records are kept; a copy carries its
    record's payload, so they are selected before copies are removed and the
    copy-removal state holds that author's records only.
    """
    signed = _signed_copies(feed)
    if user is not None:
        signed = signed.where(same_author("author", user))
    return distinct_records(signed, time_col="ts").select("partition", "offset", "ts", "payload", "author", "body")


def _signed_feed(spark: SparkSession, data_dir: str | KafkaTopics, topic: str, stream: bool = False) -> DataFrame:
    path = data_dir if isinstance(data_dir, KafkaTopics) else table_path(data_dir, TEXT_FEED)
    return stream_feed(spark, path, topic) if stream else read_feed(spark, path, topic)


def require_roster_author(spark: SparkSession, data_dir: str, user: str) -> None:
    """Raise ``ValueError`` unless ``user`` names a roster author, ignoring case."""
    known = roster_names(spark, data_dir).where(F.lower("name") == F.lit(user.lower())).limit(1).count()
    if not known:
        raise ValueError(f"{user!r} is not on the author roster")


def _lower_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_names(spark, data_dir).select("name", F.lower("name").alias("author_key"))


def signed_messages(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC, run_dir: str | None = None) -> DataFrame:
    """Typed signed messages, written to a table: partition, offset, ts, author, body."""
    run = run_dir or new_run_dir(spark, "signed_messages")
    parsed = signed_records(_signed_feed(spark, data_dir, topic)).select(
        "partition", "offset", "ts", "author", "body"
    )
    parsed.write.mode("overwrite").parquet(f"{run}/messages")
    return spark.read.parquet(f"{run}/messages")


def signed_message_rejects(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC, run_dir: str | None = None) -> DataFrame:
    """Quarantine of signed records without a colon or with an author off the roster.

    The roster side of the anti-join is the (small, fixed) roster; the planner
    broadcasts it by its measured size.
    """
    run = run_dir or new_run_dir(spark, "signed_message_rejects")
    msgs = decoded_messages(_signed_feed(spark, data_dir, topic), keep=("partition", "offset"))
    with_author = msgs.select("partition", "offset", author_of("payload").alias("author"))
    roster = _lower_roster(spark, data_dir).select("author_key").distinct()
    checked = with_author.join(roster, F.lower(F.col("author")) == F.col("author_key"), "left")
    reason = (
        F.when(F.col("author").isNull(), F.lit("no_colon"))
        .when(F.col("author_key").isNull(), F.lit("unknown_author"))
    )
    # Only rejects are shuffled to drop copies of the same record.
    rejects = checked.select("partition", "offset", "author", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    ).dropDuplicates(["partition", "offset"])
    rejects.write.mode("overwrite").parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/rejects")


def author_roster_activity(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC) -> DataFrame:
    """Messages, body tokens and first/last time per roster author, silent ones included.

    Records are aggregated per lower-cased author first, so the join with the
    roster sees one row per author, however many messages each wrote.
    """
    signed = _signed_copies(_signed_feed(spark, data_dir, topic)).select(
        "partition", "offset", "ts", F.lower("author").alias("author_key"), (space_count("body") + 1).alias("tokens")
    ).dropDuplicates(["partition", "offset"])
    per_author = signed.groupBy("author_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("tokens").alias("tokens"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return _lower_roster(spark, data_dir).join(per_author, "author_key", "left").select(
        "name",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        "first_ts",
        "last_ts",
    )


def unknown_authors(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC) -> DataFrame:
    """Authors writing in the signed topic who are not on the roster, with message counts."""
    signed = signed_records(_signed_feed(spark, data_dir, topic))
    per_author = signed.groupBy("author").agg(F.count(F.lit(1)).alias("messages"))
    roster = _lower_roster(spark, data_dir).select("author_key").distinct()
    return per_author.join(roster, F.lower(F.col("author")) == F.col("author_key"), "left_anti").select(
        "author", F.col("messages").cast("bigint")
    )


def author_message_counts(
    spark: SparkSession, data_dir: str, length: str = "60 seconds", topic: str = SIGNED_TOPIC,
    run_dir: str | None = None,
) -> DataFrame:
    """Streaming messages per lower-cased author and minute."""
    run = run_dir or new_run_dir(spark, "author_message_counts")
    signed = signed_records(_signed_feed(spark, data_dir, topic, stream=True))
    counts = windowed_token_counts(signed.select("ts", F.lower("author").alias("token")), length)
    sink = ChangelogSink(f"{run}/counts", ["window_start", "token"])
    run_stream(counts, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select(
        "window_start", F.col("token").alias("author"), F.col("n").cast("bigint").alias("messages")
    )


def _author_tokens(signed: DataFrame, marker: str | None = None) -> DataFrame:
    return explode_tokens(
        signed.select(F.lower("author").alias("author"), "body"), "body", marker, keep=["author"]
    )


def author_word_totals(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC, run_dir: str | None = None) -> DataFrame:
    """Streaming all-time word counts for every author at once: author, token, n."""
    run = run_dir or new_run_dir(spark, "author_word_totals")
    signed = signed_records(_signed_feed(spark, data_dir, topic, stream=True))
    totals = count_tokens(_author_tokens(signed), keys=["author"])
    sink = ChangelogSink(f"{run}/totals", ["author", "token"])
    run_stream(totals, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("author", "token", F.col("n").cast("bigint"))


def author_top_words_all(spark: SparkSession, data_dir: str, k: int = 10, topic: str = SIGNED_TOPIC) -> DataFrame:
    """Every author's top k words in one job: author, rank, token, n.

    The ranking keeps k rows per author in each task before its shuffle, so an
    author who writes a large share of all messages does not overload one task.
    """
    signed = signed_records(_signed_feed(spark, data_dir, topic))
    totals = count_tokens(_author_tokens(signed), keys=["author"])
    return top_k_per_group(totals, ["author"], k).select("author", "rank", "token", F.col("n").cast("bigint"))


def author_hashtag_totals(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC) -> DataFrame:
    """All-time hashtag counts per lower-cased author: author, token, n."""
    signed = signed_records(_signed_feed(spark, data_dir, topic))
    return count_tokens(_author_tokens(signed, HASHTAG), keys=["author"]).select(
        "author", "token", F.col("n").cast("bigint")
    )


def author_hashtag_affinity(spark: SparkSession, data_dir: str, topic: str = SIGNED_TOPIC) -> DataFrame:
    """How far each roster author's hashtags depart from the topic's: name, uses, departure.

    ``departure`` is half the summed difference between the hashtag shares of the
    author and those of the whole topic: 0 for the same mix, near 1 for hashtags
    that nobody else uses.  A hashtag the author leaves out differs by its share in
    the topic; as those shares sum to 1, only the author's own hashtags are joined.
    """
    uses = author_hashtag_totals(spark, data_dir, topic)
    total = uses.select(F.sum("n")).scalar()
    overall = uses.groupBy("token").agg(F.sum("n").alias("all_n")).select("token", (F.col("all_n") / total).alias("overall"))
    roster = _lower_roster(spark, data_dir)
    mine = uses.join(roster, F.col("author") == F.col("author_key"), "left_semi")
    own = mine.groupBy("author").agg(F.sum("n").alias("uses"))
    share = F.col("n") / F.col("uses")
    apart = mine.join(overall, "token").join(own, "author").groupBy("author").agg(
        F.first("uses").alias("uses"), F.sum(F.abs(share - F.col("overall")) - F.col("overall")).alias("extra")
    )
    return roster.join(apart, F.col("author_key") == F.col("author"), "left").select(
        "name",
        F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"),
        # Rounding may leave the range by a hair.
        F.when(F.col("uses") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (1 + F.col("extra")) / 2))).alias("departure"),
    )


def author_leaderboard(
    spark: SparkSession,
    data_dir: str,
    user: str,
    marker: str | None = None,
    k: int = 10,
    topic: str = SIGNED_TOPIC,
    feed_path: str | KafkaTopics | None = None,
    run_dir: str | None = None,
    job: str = "author_leaderboard",
    preview: int = 10,
) -> DataFrame:
    """One roster author's running top k body tokens (rank, token, n).

    The user is checked against the roster before the stream starts.  The
    author filter runs before tokenising, so other authors' bodies are never
    split.  ``feed_path`` reads another archive of the topic than the data
    folder's own.
    """
    require_roster_author(spark, data_dir, user)
    run = run_dir or new_run_dir(spark, job)
    path = feed_path or table_path(data_dir, TEXT_FEED)
    mine = signed_records(stream_feed(spark, path, topic), user)
    totals = count_tokens(explode_tokens(mine, "body", marker))
    sink = LeaderboardSink(f"{run}/board", k, preview=preview)
    run_stream(totals, f"{run}/checkpoint", sink, "update")
    board = sink.latest(spark)
    if board is None:
        board = spark.createDataFrame([], "rank int, token string, n bigint")
    return board.select(F.col("rank").cast("int"), "token", F.col("n").cast("bigint"))


def author_top_words(spark: SparkSession, data_dir: str, user: str = "orla", run_dir: str | None = None) -> DataFrame:
    """Running top 10 words of one roster author (default Orla)."""
    return author_leaderboard(spark, data_dir, user, None, run_dir=run_dir, job="author_top_words")


def author_top_hashtags(spark: SparkSession, data_dir: str, user: str = "orla", run_dir: str | None = None) -> DataFrame:
    """Running top 10 hashtag tokens of one roster author (default Orla)."""
    return author_leaderboard(spark, data_dir, user, HASHTAG, run_dir=run_dir, job="author_top_hashtags")


def author_messages(spark: SparkSession, data_dir: str, user: str = "orla", topic: str = SIGNED_TOPIC) -> DataFrame:
    """One roster author's signed messages: partition, offset, ts, author, body.

    The author matches ignoring case but not surrounding spaces; the user must
    be on the roster.
    """
    require_roster_author(spark, data_dir, user)
    return signed_records(_signed_feed(spark, data_dir, topic), user).select(
        "partition", "offset", "ts", "author", "body"
    )


def quiet_author_alerts(
    spark: SparkSession,
    data_dir: str,
    silence: timedelta = timedelta(minutes=5),
    lateness: timedelta = timedelta(hours=2),
    run_dir: str | None = None,
    finish: bool = True,
) -> DataFrame:
    """One alert whenever an author falls silent: author (lower-cased), last_ts, alert_ts.

    A session holds an author's messages with no more than ``silence`` between two of
    them.  Once the watermark, ``lateness`` behind the newest message, has passed a
    session's end, its alert is appended to a table and its state is dropped.  Copies of
    a record change no session, so none has to be removed.

    With ``finish`` the input is taken to be complete, and sessions that ended before its
    newest message are closed, to the millisecond; otherwise call again with the same
    ``run_dir`` as messages arrive.
    """
    run = run_dir or new_run_dir(spark, "quiet_author_alerts")
    messages = _signed_copies(_signed_feed(spark, data_dir, SIGNED_TOPIC, stream=True)).select("ts", F.lower("author").alias("author"))
    beats = heartbeats(spark, f"{run}/clock").select(F.col("timestamp").alias("ts"), F.lit(None).cast("string").alias("author"))
    timed = messages.unionByName(beats).withWatermark("ts", f"{int(lateness.total_seconds())} seconds")
    # A session takes in what comes before its gap is over, hence the microsecond.
    gap = f"{int(silence.total_seconds())} seconds 1 microsecond"
    sessions = (
        timed.where(F.col("author").isNotNull() | F.col("ts").isNull())
        .groupBy("author", F.session_window("ts", gap))
        .agg(F.max("ts").alias("last_ts"))
        .select("author", "last_ts", (F.col("last_ts") + F.lit(silence)).alias("alert_ts"))
    )
    if finish:
        run_to_end(sessions, run, lateness)
    else:
        run_append(sessions, f"{run}/checkpoint", f"{run}/results")
    return spark.read.schema(sessions.schema).parquet(f"{run}/results")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SIGNED = """
rec AS (
    SELECT * FROM text_feed WHERE topic = 'chatter_signed'
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
dec AS (SELECT "partition", "offset", "timestamp" AS ts, try(decode(value)) AS payload FROM rec),
sig AS (
    SELECT "partition", "offset", ts, payload,
           substr(payload, 1, strpos(payload, ':') - 1) AS author,
           substr(payload, strpos(payload, ':') + 1) AS body
    FROM dec WHERE payload IS NOT NULL AND strpos(payload, ':') > 0
)
"""

SIGNED_MESSAGES_SQL = f"""
WITH {_SIGNED}
SELECT "partition", "offset", ts, author, body FROM sig
"""

SIGNED_MESSAGE_REJECTS_SQL = f"""
WITH {_SIGNED.replace("WHERE payload IS NOT NULL AND strpos(payload, ':') > 0", "WHERE payload IS NOT NULL")}
SELECT "partition", "offset",
       CASE WHEN strpos(payload, ':') > 0 THEN author END AS author,
       CASE WHEN strpos(payload, ':') = 0 THEN 'no_colon' ELSE 'unknown_author' END AS reason
FROM sig
WHERE strpos(payload, ':') = 0 OR lower(author) NOT IN (SELECT lower(name) FROM roster)
"""

AUTHOR_ROSTER_ACTIVITY_SQL = f"""
WITH {_SIGNED},
a AS (
    SELECT lower(author) AS k, count(*) AS messages,
           sum(len(string_split(body, ' '))) AS tokens, min(ts) AS first_ts, max(ts) AS last_ts
    FROM sig GROUP BY 1
)
SELECT r.name, coalesce(a.messages, 0)::BIGINT AS messages, coalesce(a.tokens, 0)::BIGINT AS tokens,
       a.first_ts, a.last_ts
FROM roster AS r LEFT JOIN a ON a.k = lower(r.name)
"""

UNKNOWN_AUTHORS_SQL = f"""
WITH {_SIGNED}
SELECT author, count(*)::BIGINT AS messages FROM sig
WHERE lower(author) NOT IN (SELECT lower(name) FROM roster) GROUP BY author
"""

AUTHOR_MESSAGE_COUNTS_SQL = f"""
WITH {_SIGNED}
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start, lower(author) AS author,
       count(*)::BIGINT AS messages
FROM sig GROUP BY ALL
"""

_AUTHOR_TOKENS = f"""
{_SIGNED},
toks AS (SELECT lower(author) AS author, unnest(string_split(body, ' ')) AS token FROM sig)
"""

AUTHOR_WORD_TOTALS_SQL = f"""
WITH {_AUTHOR_TOKENS}
SELECT author, token, count(*)::BIGINT AS n FROM toks GROUP BY ALL
"""

AUTHOR_HASHTAG_TOTALS_SQL = f"""
WITH {_AUTHOR_TOKENS}
SELECT author, token, count(*)::BIGINT AS n FROM toks WHERE contains(token, '#') GROUP BY ALL
"""

AUTHOR_HASHTAG_AFFINITY_SQL = f"""
WITH {_AUTHOR_TOKENS},
h AS (SELECT author, token, count(*) AS n FROM toks WHERE contains(token, '#') GROUP BY ALL),
o AS (SELECT token, sum(n) / (SELECT sum(n) FROM h) AS share FROM h GROUP BY token),
u AS (SELECT author, sum(n) AS uses FROM h GROUP BY author),
d AS (
    SELECT u.author, u.uses, sum(abs(coalesce(h.n, 0) / u.uses - o.share)) / 2 AS departure
    FROM u CROSS JOIN o LEFT JOIN h ON h.author = u.author AND h.token = o.token GROUP BY ALL
)
SELECT name, coalesce(uses, 0)::BIGINT AS uses, departure FROM roster LEFT JOIN d ON d.author = lower(name)
"""

AUTHOR_TOP_WORDS_ALL_SQL = f"""
WITH {_AUTHOR_TOKENS},
c AS (SELECT author, token, count(*)::BIGINT AS n FROM toks GROUP BY ALL)
SELECT author, (row_number() OVER (PARTITION BY author ORDER BY n DESC, token ASC))::INTEGER AS rank, token, n
FROM c QUALIFY rank <= 10
"""


def _author_top(filter_sql: str) -> str:
    return f"""
WITH {_AUTHOR_TOKENS},
c AS (SELECT token, count(*)::BIGINT AS n FROM toks WHERE author = 'orla' {filter_sql} GROUP BY token)
SELECT (row_number() OVER (ORDER BY n DESC, token ASC))::INTEGER AS rank, token, n FROM c QUALIFY rank <= 10
"""


AUTHOR_TOP_WORDS_SQL = _author_top("")
AUTHOR_TOP_HASHTAGS_SQL = _author_top("AND contains(token, '#')")

AUTHOR_MESSAGES_SQL = f"""
WITH {_SIGNED}
SELECT "partition", "offset", ts, author, body FROM sig WHERE lower(author) = 'orla'
"""


QUIET_AUTHOR_ALERTS_SQL = f"""
WITH {_SIGNED},
wrote AS (SELECT DISTINCT lower(author) AS author, ts FROM sig),
later AS (
    SELECT *, coalesce(lead(ts) OVER (PARTITION BY author ORDER BY ts), max(ts) OVER ()) AS after FROM wrote
)
SELECT author, ts, ts + INTERVAL 5 MINUTE FROM later WHERE after > ts + INTERVAL 5 MINUTE
"""
