"""Jobs over the tweet topic: participation per hashtag, mentions, statuses, rejects.

Each record's JSON is parsed once with a narrow schema.  Unusable records are
dropped without failing a batch; ``tweet_rejects`` says why each one failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions import tweets as tw
from tagstream.operators.counts import top_k, top_k_per_group
from tagstream.operators.links import attention_scores, triangle_counts
from tagstream.operators.participation import hashtag_pairs, hashtag_summary_aggs, participation, person_pairs
from tagstream.sources.feed import KafkaTopics, distinct_records, read_feed, stream_feed
from tagstream.sources.tables import TWEET_FEED, TWEET_TOPIC, table_path
from tagstream.streaming.ledger import OffsetLedger
from tagstream.streaming.runner import ChangelogSink, LeaderboardSink, PerTriggerSink, run_stream
from tagstream.workspace import new_run_dir


def tweet_records(spark: SparkSession, data_dir: str | KafkaTopics, stream: bool = False, lateness: str | None = None) -> DataFrame:
    """Distinct records of the tweet topic, from the archive in ``data_dir`` or a broker.

    On a stream, ``lateness`` sets a watermark on the record time, bounding
    the state of copy removal and of windowed aggregations downstream.
    """
    source = data_dir if isinstance(data_dir, KafkaTopics) else table_path(data_dir, TWEET_FEED)
    feed = stream_feed(spark, source, TWEET_TOPIC) if stream else read_feed(spark, source, TWEET_TOPIC)
    return distinct_records(feed, horizon=lateness if stream else None)


def parsed_copies(spark: SparkSession, data_dir: str | KafkaTopics) -> DataFrame:
    """Every archived row of the tweet topic, parsed, with the copies still in it.

    A copy repeats its record, so batch jobs first keep what they need of the parsed
    rows and drop copies then: no raw document is shuffled.
    """
    source = data_dir if isinstance(data_dir, KafkaTopics) else table_path(data_dir, TWEET_FEED)
    return tw.parse_tweets(read_feed(spark, source, TWEET_TOPIC))


def statuses(spark: SparkSession, data_dir: str, stream: bool = False, lateness: str | None = None) -> DataFrame:
    """Usable statuses: partition, offset, ts, author, people, hashtags (ASCII), all_hashtags."""
    if stream:
        return tw.usable_statuses(tweet_records(spark, data_dir, stream, lateness))
    # A copy repeats its record, so parsing first changes nothing, and only the
    # parsed fields of usable statuses are shuffled, not the documents.
    source = data_dir if isinstance(data_dir, KafkaTopics) else table_path(data_dir, TWEET_FEED)
    return tw.usable_statuses(read_feed(spark, source, TWEET_TOPIC)).dropDuplicates(["partition", "offset"])


# ---------------------------------------------------------------- windows and totals


def hashtag_participants(
    spark: SparkSession, data_dir: str, length: str = "10 seconds", run_dir: str | None = None,
    preview: int = 20, lateness: str | None = None,
) -> DataFrame:
    """Streaming per window and hashtag: n (credited uses) and people (sorted).

    With ``lateness`` windows closed longer ago than that are evicted from state.
    """
    run = run_dir or new_run_dir(spark, "hashtag_participants")
    rows = participation(statuses(spark, data_dir, stream=True, lateness=lateness), keep=("ts",))
    summary = (
        rows.groupBy(F.window("ts", length).alias("w"), "hashtag")
        .agg(*hashtag_summary_aggs())
        .select(F.col("w.start").alias("window_start"), "hashtag", "n", "people")
    )
    sink = ChangelogSink(f"{run}/summary", ["window_start", "hashtag"], preview=preview)
    run_stream(summary, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("window_start", "hashtag", F.col("n").cast("bigint"), "people")


def trending_hashtags(
    spark: SparkSession, data_dir: str, threshold: int = 1, k: int = 20, length: str = "10 seconds",
    run_dir: str | None = None,
) -> DataFrame:
    """Per window, the top k hashtags with at least ``threshold`` credited uses."""
    summary = hashtag_participants(spark, data_dir, length, run_dir=run_dir, preview=0)
    kept = summary.where(F.col("n") >= threshold)
    return top_k_per_group(kept, ["window_start"], k, count_col="n", key="hashtag").select(
        "window_start", "rank", "hashtag", "n", "people"
    )


def _running_participation(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Streaming credited uses per hashtag and person, brought up to date.

    State and table hold one small row per pair.  People are gathered only when the
    result is read, so a trigger never rewrites everyone who used a popular hashtag.
    """
    rows = participation(statuses(spark, data_dir, stream=True), keep=())
    totals = rows.groupBy("hashtag", "person").agg(F.sum("credited").alias("credited"))
    sink = ChangelogSink(f"{run}/pairs", ["hashtag", "person"])
    run_stream(totals, f"{run}/checkpoint", sink, "update")
    return sink.current(spark)


def running_hashtag_participants(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming all-time summary per hashtag: n and people."""
    pairs = _running_participation(spark, data_dir, run_dir or new_run_dir(spark, "running_hashtag_participants"))
    return pairs.groupBy("hashtag").agg(*hashtag_summary_aggs())


def running_trending_hashtags(
    spark: SparkSession, data_dir: str, threshold: int = 1, k: int = 20, run_dir: str | None = None
) -> DataFrame:
    """All-time top k hashtags meeting the threshold, with their people.

    Hashtags are ranked by their counts first; people are gathered for the top k only.
    """
    pairs = _running_participation(spark, data_dir, run_dir or new_run_dir(spark, "running_trending_hashtags"))
    counts = pairs.groupBy("hashtag").agg(F.sum("credited").alias("n"))
    board = top_k(counts.where(F.col("n") >= threshold), k, key="hashtag")
    people = pairs.join(F.broadcast(board.select("hashtag")), "hashtag", "left_semi").groupBy("hashtag").agg(
        F.array_sort(F.collect_set("person")).alias("people")
    )
    return board.join(people, "hashtag").select("rank", "hashtag", "n", "people")


def top_status_hashtags(spark: SparkSession, data_dir: str | KafkaTopics, k: int = 10, run_dir: str | None = None) -> DataFrame:
    """Streaming top k hashtags by uses in usable statuses: rank, hashtag, uses."""
    run = run_dir or new_run_dir(spark, "top_status_hashtags")
    uses = statuses(spark, data_dir, stream=True).select(F.explode("hashtags").alias("hashtag"))
    totals = uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("uses"))
    sink = LeaderboardSink(f"{run}/board", k, count_col="uses", key="hashtag")
    run_stream(totals, f"{run}/checkpoint", sink, "update")
    board = sink.latest(spark)
    if board is None:
        board = spark.createDataFrame([], "rank int, hashtag string, uses bigint")
    return board.select(F.col("rank").cast("int"), "hashtag", F.col("uses").cast("bigint"))


def hashtag_reach_approx(spark: SparkSession, data_dir: str, lg_k: int = 14, run_dir: str | None = None) -> DataFrame:
    """Streaming per hashtag: exact uses and an estimate of distinct people.

    Each hashtag keeps a HyperLogLog sketch of its people, which stays an exact
    list while a hashtag has few people and never grows past 2^lg_k registers;
    at lg_k = 14 the relative standard error is under 1%, so an estimate
    strays 5% from the exact count only at more than five standard errors.
    """
    run = run_dir or new_run_dir(spark, "hashtag_reach_approx")
    rows = participation(statuses(spark, data_dir, stream=True), keep=())
    reach = rows.groupBy("hashtag").agg(
        F.sum("uses").cast("bigint").alias("uses"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("person", lg_k)), F.lit(1))
        .cast("bigint").alias("people_estimate"),
    )
    sink = ChangelogSink(f"{run}/reach", ["hashtag"])
    run_stream(reach, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("hashtag", "uses", "people_estimate")


def hashtag_people_rollup(spark: SparkSession, data_dir: str, lg_k: int = 14, run_dir: str | None = None) -> DataFrame:
    """Estimated distinct people by minute, hour, hashtag and topic: level, hashtag, window_start, people_estimate.

    Each trigger stores one sketch of bounded size for every hashtag and minute it saw.
    Sketches merge, so all levels come from the stored ones without another look at the
    topic, and a person counted twice, in a copy or another trigger, changes nothing.
    """
    run = run_dir or new_run_dir(spark, "hashtag_people_rollup")

    def sketches(batch: DataFrame) -> DataFrame:
        usable = tw.parse_tweets(batch, keep=()).where(tw.usable())
        uses = usable.select("ts", tw.people().alias("people"), F.explode(F.array_distinct(tw.ascii_hashtags())).alias("hashtag"))
        minute = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 60) * 60)
        people = uses.select("hashtag", minute.alias("minute"), F.explode("people").alias("person"))
        return people.groupBy("hashtag", "minute").agg(F.hll_sketch_agg("person", lg_k).alias("people"))

    sink = PerTriggerSink(f"{run}/sketches", sketches)
    run_stream(stream_feed(spark, table_path(data_dir, TWEET_FEED), TWEET_TOPIC), f"{run}/checkpoint", sink, "append")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("minute") / 3600) * 3600)
    groups = [("minute", F.col("hashtag"), F.col("minute")), ("hour", F.col("hashtag"), hour), ("hashtag", F.col("hashtag"), None), ("topic", None, None)]
    levels = F.array(
        *(
            F.struct(
                F.lit(level).alias("level"),
                (F.lit(None).cast("string") if tag is None else tag).alias("hashtag"),
                (F.lit(None).cast("timestamp") if start is None else start).alias("window_start"),
            )
            for level, tag, start in groups
        )
    )
    grouped = sink.all_batches(spark).select(F.explode(levels).alias("group"), "people").groupBy("group.level", "group.hashtag", "group.window_start")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("people"))
    return grouped.agg(F.greatest(estimate, F.lit(1)).cast("bigint").alias("people_estimate"))


def hashtag_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct people and authors per hashtag, without returning the people."""
    rows = participation(statuses(spark, data_dir), keep=())
    return rows.groupBy("hashtag").agg(
        F.sum("credited").cast("bigint").alias("n"),
        F.countDistinct("person").cast("bigint").alias("people"),
        F.countDistinct("author").cast("bigint").alias("authors"),
    )


def status_mention_counts(spark: SparkSession, data_dir: str, length: str = "5 seconds", run_dir: str | None = None) -> DataFrame:
    """Streaming '@' + screen name uses per window from the structured mention lists."""
    run = run_dir or new_run_dir(spark, "status_mention_counts")
    parsed = tw.parse_tweets(tweet_records(spark, data_dir, stream=True), keep=())
    uses = parsed.where(F.coalesce(tw.mentions_complete(), F.lit(False))).select(
        "ts", F.explode(tw.mentions()).alias("mention")
    )
    counts = (
        uses.groupBy(F.window("ts", length).alias("w"), "mention")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "mention", "n")
    )
    sink = ChangelogSink(f"{run}/counts", ["window_start", "mention"])
    run_stream(counts, f"{run}/checkpoint", sink, "update")
    return sink.current(spark).select("window_start", "mention", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- parsed tables and rejects


def tweet_entities(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming parse into a statuses table and a quarantine table.

    Each trigger writes its usable statuses and its rejects with their reason
    into per-batch folders, overwritten if the batch is replayed, so a restart
    never duplicates rows.  Returns the statuses table.
    """
    run = run_dir or new_run_dir(spark, "tweet_entities")
    feed = stream_feed(spark, table_path(data_dir, TWEET_FEED), TWEET_TOPIC)
    entities = PerTriggerSink(f"{run}/statuses")
    rejects = PerTriggerSink(f"{run}/rejects")

    def write_both(records: DataFrame, batch_id: int) -> None:
        batch = tw.parse_tweets(records).persist()
        try:
            marked = batch.withColumn("reason", tw.reject_reason())
            entities(
                marked.where(F.col("reason").isNull()).select(
                    "partition", "offset", "ts",
                    tw.author().alias("author"),
                    tw.people().alias("people"),
                    tw.ascii_hashtags().alias("hashtags"),
                ),
                batch_id,
            )
            rejects(marked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"), batch_id)
        finally:
            batch.unpersist()

    run_stream(feed, f"{run}/checkpoint", OffsetLedger(f"{run}/seen").once_each(write_both), "append")
    return spark.read.parquet(f"{run}/statuses").drop("batch_id")


def tweet_rejects(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quarantine table of unusable tweet records with the first rule each breaks."""
    run = run_dir or new_run_dir(spark, "tweet_rejects")
    parsed = parsed_copies(spark, data_dir)
    out = parsed.select("partition", "offset", tw.reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    ).dropDuplicates(["partition", "offset"])
    out.write.mode("overwrite").parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/rejects")


def hashtag_person_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence and person of each usable status."""
    return person_pairs(statuses(spark, data_dir)).select("partition", "offset", "hashtag", "person", "is_author")


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses carrying each pair of distinct ASCII hashtags together."""
    pairs = hashtag_pairs(statuses(spark, data_dir))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).cast("bigint").alias("statuses"))


def mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention counts per author and mentioned screen name."""
    parsed = parsed_copies(spark, data_dir)
    ok = parsed.where(tw.author().isNotNull() & F.coalesce(tw.mentions_complete(), F.lit(False)))
    named = ok.select(
        "partition", "offset", tw.author().alias("author"), F.col("j.entities.user_mentions.screen_name").alias("names")
    ).where(F.size("names") > 0).dropDuplicates(["partition", "offset"])
    edges = named.select("author", F.explode("names").alias("mentioned"))
    return edges.groupBy("author", "mentioned").agg(F.count(F.lit(1)).cast("bigint").alias("mentions"))


def mention_influence(spark: SparkSession, data_dir: str, damping: float = 0.85, run_dir: str | None = None) -> DataFrame:
    """Attention each screen name draws from names that draw attention themselves: name, score."""
    run = run_dir or new_run_dir(spark, "mention_influence")
    mention_graph(spark, data_dir).write.mode("overwrite").parquet(f"{run}/mentions")
    return attention_scores(spark.read.parquet(f"{run}/mentions"), f"{run}/scores", damping)


def mention_triangles(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """For each screen name, how many of the names it is tied to by mentions are tied to each other."""
    run = run_dir or new_run_dir(spark, "mention_triangles")
    mention_graph(spark, data_dir).write.mode("overwrite").parquet(f"{run}/mentions")
    return triangle_counts(spark.read.parquet(f"{run}/mentions"), f"{run}/triangles")


def statuses_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status records, distinct ids and first/last record time per screen name."""
    parsed = parsed_copies(spark, data_dir)
    status = parsed.where(F.col("j.id").isNotNull() & tw.author().isNotNull()).select(
        "partition", "offset", tw.author().alias("author"), F.col("j.id").alias("id"), "ts"
    ).dropDuplicates(["partition", "offset"])
    return status.groupBy("author").agg(
        F.count(F.lit(1)).cast("bigint").alias("statuses"),
        F.countDistinct("id").cast("bigint").alias("distinct_ids"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status id, from its earliest record (then lowest partition, offset).

    Copies need no removal of their own, as the earliest record stays the same.
    """
    parsed = parsed_copies(spark, data_dir)
    status = parsed.where(F.col("j.id").isNotNull()).select(
        F.col("j.id").alias("id"), "ts", "partition", "offset", F.col("payload").alias("value")
    )
    first = status.groupBy("id").agg(F.min(F.struct("ts", "partition", "offset", "value")).alias("f"))
    return first.select("id", "f.partition", "f.offset", "f.ts", "f.value")


def non_ascii_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags the ASCII rule removes: uses, statuses holding them, statuses it empties."""
    st = statuses(spark, data_dir).select(
        "partition", "offset", "all_hashtags", (F.size("hashtags") == 0).alias("emptied")
    )
    removed = st.select(
        "partition", "offset", "emptied",
        F.explode(F.filter("all_hashtags", lambda h: F.octet_length(h) != F.length(h))).alias("hashtag"),
    )
    per_status = removed.groupBy("partition", "offset", "hashtag").agg(
        F.count(F.lit(1)).alias("uses"), F.first("emptied").alias("emptied")
    )
    return per_status.groupBy("hashtag").agg(
        F.sum("uses").cast("bigint").alias("uses"),
        F.count(F.lit(1)).cast("bigint").alias("statuses"),
        F.count_if("emptied").cast("bigint").alias("emptied"),
    )


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last record time of each ASCII hashtag, its uses and statuses."""
    st = statuses(spark, data_dir)
    per_status = st.select(
        "ts", F.explode(F.transform(F.array_distinct("hashtags"), lambda h: F.struct(
            h.alias("hashtag"), F.size(F.filter("hashtags", lambda x: x == h)).alias("uses")
        ))).alias("t")
    )
    return per_status.groupBy(F.col("t.hashtag").alias("hashtag")).agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.sum("t.uses").cast("bigint").alias("uses"),
        F.count(F.lit(1)).cast("bigint").alias("statuses"),
    )


def usable_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable statuses before the ASCII rule: partition, offset, ts, author, people, hashtags."""
    return statuses(spark, data_dir).select(
        "partition", "offset", "ts", "author", "people", F.col("all_hashtags").alias("hashtags")
    )


def ascii_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable status, the hashtags left after dropping any with a non-ASCII character."""
    return statuses(spark, data_dir).select("partition", "offset", "hashtags")


def hashtag_summary(spark: SparkSession, data_dir: str, threshold: int | None = None) -> DataFrame:
    """All-time hashtag summary in one batch job: hashtag, n, people (sorted).

    With a threshold only hashtags with n >= threshold are kept.
    """
    rows = participation(statuses(spark, data_dir), keep=())
    summary = rows.groupBy("hashtag").agg(*hashtag_summary_aggs())
    if threshold is not None:
        summary = summary.where(F.col("n") >= threshold)
    return summary.select("hashtag", F.col("n").cast("bigint"), "people")


def hashtag_summary_min_count(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    """The all-time hashtag summary kept to hashtags with at least ``threshold`` credited uses."""
    return hashtag_summary(spark, data_dir, threshold)


def hashtag_top_author_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each hashtag's use comes from its busiest author.

    Per ASCII hashtag of usable statuses: uses (repeats counted), authors
    (distinct), top_author (most uses, ties to the lower name by code point),
    top_author_uses and top_share = top_author_uses / uses.  A share near 1 on
    a busy hashtag marks a one-account campaign.  Uses are first summed per
    (hashtag, author), so a hashtag dominated by one author still sends only
    one row per task and author to the final step.
    """
    uses = statuses(spark, data_dir).select("author", F.explode("hashtags").alias("hashtag"))
    per_author = uses.groupBy("hashtag", "author").agg(F.count(F.lit(1)).alias("n"))
    per_tag = per_author.groupBy("hashtag").agg(
        F.sum("n").cast("bigint").alias("uses"),
        F.count(F.lit(1)).cast("bigint").alias("authors"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("author").alias("author"))).alias("top"),
    )
    return per_tag.select(
        "hashtag",
        "uses",
        "authors",
        F.col("top.author").alias("top_author"),
        (-F.col("top.neg")).cast("bigint").alias("top_author_uses"),
        ((-F.col("top.neg")) / F.col("uses")).cast("double").alias("top_share"),
    )


def mutual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of screen names that mention each other: name_a < name_b, with counts both ways.

    Built from the mention graph by joining each edge with its reverse; both
    sides are keyed by the name pair, so no single account concentrates the join.
    """
    edges = mention_graph(spark, data_dir)
    forward = edges.where(F.col("author") < F.col("mentioned")).select(
        F.col("author").alias("name_a"), F.col("mentioned").alias("name_b"), F.col("mentions").alias("a_to_b")
    )
    backward = edges.where(F.col("mentioned") < F.col("author")).select(
        F.col("mentioned").alias("name_a"), F.col("author").alias("name_b"), F.col("mentions").alias("b_to_a")
    )
    return forward.join(backward, ["name_a", "name_b"]).select(
        "name_a", "name_b", F.col("a_to_b").cast("bigint"), F.col("b_to_a").cast("bigint")
    )


def author_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Bursts of activity per tweet author: statuses at most ``gap_seconds`` apart.

    Per usable status of the tweet topic, keyed by author: one row per session
    with author, session_start, session_end, statuses and hashtag_uses (ASCII
    hashtags, repeats counted).  Sessions are found chunk by chunk and stitched,
    so an account posting a large share of all statuses is never ordered in a
    single task.
    """
    from tagstream.operators.sessions import sessions

    events = statuses(spark, data_dir).select("author", "ts", F.size("hashtags").alias("tags"))
    out = sessions(events, "author", "ts", gap_seconds, {"hashtag_uses": "tags"})
    return out.select(
        "author", "session_start", "session_end", F.col("events").alias("statuses"), "hashtag_uses"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARSED = r"""
rec AS (
    SELECT * FROM tweet_feed
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
dec AS (SELECT "partition", "offset", "timestamp" AS ts, value, try(decode(value)) AS payload FROM rec),
js AS (
    SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS doc FROM dec
),
parsed AS (
    SELECT *,
        json_type(doc) AS doc_type,
        json_type(doc, '$.user.screen_name') AS author_type,
        json_extract_string(doc, '$.user.screen_name') AS author,
        json_type(doc, '$.entities.hashtags') AS h_type,
        json_type(doc, '$.entities.user_mentions') AS m_type,
        list_transform(json_extract(doc, '$.entities.hashtags[*]'), lambda e: json_extract_string(e, '$.text')) AS htexts,
        list_transform(json_extract(doc, '$.entities.user_mentions[*]'), lambda e: json_extract_string(e, '$.screen_name')) AS mnames
    FROM js
),
checked AS (
    SELECT *,
        author_type = 'VARCHAR' AND h_type = 'ARRAY' AND m_type = 'ARRAY'
            AND len(list_filter(htexts, lambda x: x IS NULL)) = 0
            AND len(list_filter(mnames, lambda x: x IS NULL)) = 0 AS complete
    FROM parsed
),
usable AS (
    SELECT "partition", "offset", ts, author,
        list_transform(mnames, lambda m: '@' || m) || [author] AS people,
        list_filter(list_transform(htexts, lambda h: '#' || h), lambda h: NOT regexp_matches(h, '[^\x00-\x7F]')) AS hashtags,
        list_transform(htexts, lambda h: '#' || h) AS all_hashtags
    FROM checked WHERE coalesce(complete, false) AND len(htexts) > 0
)
"""

HASHTAG_PARTICIPANTS_SQL = f"""
WITH {_PARSED},
uses AS (SELECT ts, author, people, unnest(hashtags) AS hashtag FROM usable)
SELECT to_timestamp((epoch_us(ts) // 10000000) * 10) AS window_start, hashtag,
       sum(CASE WHEN contains(author, '@') THEN 0 ELSE 1 END)::BIGINT AS n,
       list_sort(list_distinct(flatten(list(people)))) AS people
FROM uses GROUP BY ALL
"""

TRENDING_HASHTAGS_SQL = f"""
WITH p AS ({HASHTAG_PARTICIPANTS_SQL})
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag ASC))::INTEGER AS rank,
       hashtag, n, people
FROM p WHERE n >= 1 QUALIFY rank <= 20
"""

RUNNING_HASHTAG_PARTICIPANTS_SQL = f"""
WITH {_PARSED},
uses AS (SELECT author, people, unnest(hashtags) AS hashtag FROM usable)
SELECT hashtag, sum(CASE WHEN contains(author, '@') THEN 0 ELSE 1 END)::BIGINT AS n,
       list_sort(list_distinct(flatten(list(people)))) AS people
FROM uses GROUP BY hashtag
"""

RUNNING_TRENDING_HASHTAGS_SQL = f"""
WITH p AS ({RUNNING_HASHTAG_PARTICIPANTS_SQL})
SELECT (row_number() OVER (ORDER BY n DESC, hashtag ASC))::INTEGER AS rank, hashtag, n, people
FROM p WHERE n >= 1 QUALIFY rank <= 20
"""

TOP_STATUS_HASHTAGS_SQL = f"""
WITH {_PARSED},
c AS (SELECT hashtag, count(*)::BIGINT AS uses FROM (SELECT unnest(hashtags) AS hashtag FROM usable) GROUP BY hashtag)
SELECT (row_number() OVER (ORDER BY uses DESC, hashtag ASC))::INTEGER AS rank, hashtag, uses
FROM c QUALIFY rank <= 10
"""

HASHTAG_PEOPLE_COUNTS_SQL = f"""
WITH {_PARSED},
uses AS (SELECT "partition", "offset", author, people, unnest(hashtags) AS hashtag FROM usable),
n AS (SELECT hashtag, sum(CASE WHEN contains(author, '@') THEN 0 ELSE 1 END)::BIGINT AS n,
             count(DISTINCT author)::BIGINT AS authors FROM uses GROUP BY hashtag),
pp AS (SELECT hashtag, count(DISTINCT person)::BIGINT AS people
       FROM (SELECT hashtag, unnest(people) AS person FROM uses) GROUP BY hashtag)
SELECT n.hashtag, n.n, pp.people, n.authors FROM n JOIN pp USING (hashtag)
"""

STATUS_MENTION_COUNTS_SQL = f"""
WITH {_PARSED},
ok AS (
    SELECT ts, mnames FROM checked
    WHERE m_type = 'ARRAY' AND len(list_filter(mnames, lambda x: x IS NULL)) = 0
)
SELECT to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start, '@' || m AS mention,
       count(*)::BIGINT AS n
FROM (SELECT ts, unnest(mnames) AS m FROM ok) GROUP BY ALL
"""

TWEET_ENTITIES_SQL = f"""
WITH {_PARSED}
SELECT "partition", "offset", ts, author, people, hashtags FROM usable
"""

TWEET_REJECTS_SQL = f"""
WITH {_PARSED},
r AS (
    SELECT "partition", "offset",
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN doc IS NULL OR doc_type <> 'OBJECT' THEN 'not_json'
             WHEN NOT coalesce(complete, false) THEN 'missing_field'
             WHEN len(htexts) = 0 THEN 'no_hashtags' END AS reason
    FROM checked
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

HASHTAG_PERSON_PAIRS_SQL = f"""
WITH {_PARSED},
h AS (SELECT "partition", "offset", people, unnest(hashtags) AS hashtag FROM usable)
SELECT "partition", "offset", hashtag, person, NOT contains(person, '@') AS is_author
FROM (SELECT "partition", "offset", hashtag, unnest(people) AS person FROM h)
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {_PARSED},
s AS (SELECT "partition", "offset", unnest(list_distinct(hashtags)) AS tag FROM usable)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS statuses
FROM s AS a JOIN s AS b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.tag < b.tag
GROUP BY ALL
"""

MENTION_GRAPH_SQL = f"""
WITH {_PARSED},
ok AS (
    SELECT author, mnames FROM checked
    WHERE author_type = 'VARCHAR' AND m_type = 'ARRAY' AND len(list_filter(mnames, lambda x: x IS NULL)) = 0
)
SELECT author, mentioned, count(*)::BIGINT AS mentions
FROM (SELECT author, unnest(mnames) AS mentioned FROM ok) GROUP BY ALL
"""

STATUSES_PER_AUTHOR_SQL = f"""
WITH {_PARSED},
st AS (
    SELECT author, json_extract(doc, '$.id')::BIGINT AS id, ts FROM checked
    WHERE author_type = 'VARCHAR' AND json_type(doc, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT author, count(*)::BIGINT AS statuses, count(DISTINCT id)::BIGINT AS distinct_ids,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM st GROUP BY author
"""

DISTINCT_STATUSES_SQL = f"""
WITH {_PARSED},
st AS (
    SELECT json_extract(doc, '$.id')::BIGINT AS id, "partition", "offset", ts, payload AS value FROM checked
    WHERE json_type(doc, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT id, "partition", "offset", ts, value FROM st
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, "partition", "offset") = 1
"""

NON_ASCII_HASHTAGS_SQL = r"""
WITH """ + _PARSED + r""",
h AS (
    SELECT "partition", "offset", len(hashtags) = 0 AS emptied, unnest(all_hashtags) AS hashtag FROM usable
),
bad AS (SELECT * FROM h WHERE regexp_matches(hashtag, '[^\x00-\x7F]'))
SELECT hashtag, count(*)::BIGINT AS uses,
       count(DISTINCT ("partition", "offset"))::BIGINT AS statuses,
       count(DISTINCT CASE WHEN emptied THEN ("partition", "offset") END)::BIGINT AS emptied
FROM bad GROUP BY hashtag
"""

HASHTAG_FIRST_SEEN_SQL = f"""
WITH {_PARSED},
h AS (SELECT "partition", "offset", ts, unnest(hashtags) AS hashtag FROM usable)
SELECT hashtag, min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS uses,
       count(DISTINCT ("partition", "offset"))::BIGINT AS statuses
FROM h GROUP BY hashtag
"""

USABLE_TWEETS_SQL = f"""
WITH {_PARSED}
SELECT "partition", "offset", ts, author, people, all_hashtags AS hashtags FROM usable
"""

ASCII_HASHTAGS_SQL = f"""
WITH {_PARSED}
SELECT "partition", "offset", hashtags FROM usable
"""

HASHTAG_SUMMARY_SQL = RUNNING_HASHTAG_PARTICIPANTS_SQL

HASHTAG_SUMMARY_MIN_COUNT_SQL = f"SELECT * FROM ({RUNNING_HASHTAG_PARTICIPANTS_SQL}) WHERE n >= 1"

HASHTAG_TOP_AUTHOR_SHARE_SQL = f"""
WITH {_PARSED},
u AS (SELECT author, unnest(hashtags) AS hashtag FROM usable),
pa AS (SELECT hashtag, author, count(*) AS n FROM u GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY n DESC, author ASC) AS r,
           sum(n) OVER (PARTITION BY hashtag) AS uses, count(*) OVER (PARTITION BY hashtag) AS authors
    FROM pa
)
SELECT hashtag, uses::BIGINT AS uses, authors::BIGINT AS authors, author AS top_author,
       n::BIGINT AS top_author_uses, n / uses AS top_share
FROM ranked WHERE r = 1
"""

MUTUAL_MENTIONS_SQL = f"""
WITH g AS ({MENTION_GRAPH_SQL})
SELECT f.author AS name_a, f.mentioned AS name_b, f.mentions AS a_to_b, b.mentions AS b_to_a
FROM g AS f JOIN g AS b ON b.author = f.mentioned AND b.mentioned = f.author
WHERE f.author < f.mentioned
"""

AUTHOR_SESSIONS_SQL = f"""
WITH {_PARSED},
e AS (SELECT author, ts, len(hashtags) AS tags FROM usable),
f AS (
    SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY author ORDER BY ts)) <= 300000000
                   THEN 0 ELSE 1 END AS new_session
    FROM e
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY author ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT author, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS statuses,
       sum(tags)::BIGINT AS hashtag_uses
FROM s GROUP BY author, sid
"""


# Exact people of the groups whose numbers hashtag_people_rollup estimates.
HASHTAG_PEOPLE_LEVELS_SQL = f"""
WITH {_PARSED},
uses AS (SELECT ts, people, unnest(hashtags) AS hashtag FROM usable),
each AS (SELECT hashtag, epoch_us(ts) // 60000000 AS minute, unnest(people) AS person FROM uses)
SELECT 'minute', hashtag, to_timestamp(minute * 60), count(DISTINCT person) FROM each GROUP BY hashtag, minute
UNION ALL
SELECT 'hour', hashtag, to_timestamp(minute // 60 * 3600), count(DISTINCT person) FROM each GROUP BY hashtag, minute // 60
UNION ALL
SELECT 'hashtag', hashtag, NULL, count(DISTINCT person) FROM each GROUP BY hashtag
UNION ALL
SELECT 'topic', NULL, NULL, count(DISTINCT person) FROM each HAVING count(*) > 0
"""

MENTION_TRIANGLES_SQL = f"""
WITH g AS ({MENTION_GRAPH_SQL}),
both_ways AS (
    SELECT author AS a, mentioned AS b FROM g WHERE author <> mentioned UNION SELECT mentioned, author FROM g WHERE author <> mentioned
),
names AS (SELECT author AS name FROM g UNION SELECT mentioned FROM g),
near AS (SELECT a AS name, count(*) AS neighbours FROM both_ways GROUP BY a),
tri AS (
    SELECT x.a AS name, count(*) AS triangles
    FROM both_ways x JOIN both_ways y ON x.a = y.a AND x.b < y.b JOIN both_ways z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT name, coalesce(neighbours, 0), coalesce(triangles, 0),
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END
FROM names LEFT JOIN near USING (name) LEFT JOIN tri USING (name)
"""
