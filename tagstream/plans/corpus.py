"""Corpus jobs: word counts, the word-chain model, sampling and generated feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tagstream.operators.counts import count_tokens, explode_tokens, rank_all
from tagstream.operators.markov import (
    explode_transitions,
    first_fitting,
    merge_counts,
    sample_walks,
    sampling_index,
    smoothed_probabilities,
    transition_counts,
    transition_text,
    with_probability,
)
from tagstream.sources.feed import KafkaTopics, decoded_messages, distinct_records, read_feed
from tagstream.sources.publish import as_records, publish
from tagstream.sources.tables import CORPUS, PLAIN_TOPIC, SIGNED_TOPIC, TEXT_FEED, read_table, roster_names, table_path
from tagstream.workspace import ensure_checkpoint_dir, new_run_dir


def corpus_lines(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Corpus lines as a ``value`` column: a line table (Parquet) or plain text files."""
    if fmt == "text":
        return spark.read.text(source)
    return spark.read.parquet(source).select("value")


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all corpus lines."""
    lines = corpus_lines(spark, table_path(data_dir, CORPUS))
    return count_tokens(explode_tokens(lines, "value")).select("token", F.col("n").cast("bigint"))


# ---------------------------------------------------------------- model


def markov_transitions(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Fit the order-2 chain and write its transition table: word1, word2, next, n, probability."""
    run = run_dir or new_run_dir(spark, "markov_transitions")
    lines = corpus_lines(spark, table_path(data_dir, CORPUS))
    with_probability(transition_counts(lines)).write.mode("overwrite").parquet(f"{run}/transitions")
    return spark.read.parquet(f"{run}/transitions")


def message_chain_scores(spark: SparkSession, data_dir: str, topic: str = PLAIN_TOPIC, run_dir: str | None = None) -> DataFrame:
    """How likely the corpus chain is to produce each message of a topic.

    One row per message with words: partition, offset, its ``transitions``, how
    many of them the chain has ``known``, and the sum of those natural logarithms.
    A message the generator wrote has no unknown transition.
    """
    transition = transition_text().alias("transition")
    model = markov_transitions(spark, data_dir, run_dir).select(transition, F.ln("probability").alias("log_p"))
    msgs = decoded_messages(read_feed(spark, table_path(data_dir, TEXT_FEED), topic), ("topic", "partition", "offset", "timestamp"))
    steps = explode_transitions(distinct_records(msgs, time_col="ts"), "payload", ("partition", "offset"))
    return steps.select("partition", "offset", transition).join(model, "transition", "left").groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("transitions"), F.count("log_p").alias("known"), F.sum("log_p").alias("log_probability")
    )


def smoothed_chain_scores(spark: SparkSession, data_dir: str, topic: str = PLAIN_TOPIC, run_dir: str | None = None) -> DataFrame:
    """Score every message with words under the corpus chain: partition, offset, transitions, log_probability.

    Transitions that the corpus lacks get a probability from shorter contexts, so all
    messages have a finite score and can be compared.
    """
    run = run_dir or new_run_dir(spark, "smoothed_chain_scores")
    model = markov_transitions(spark, data_dir, run)
    msgs = decoded_messages(read_feed(spark, table_path(data_dir, TEXT_FEED), topic), ("topic", "partition", "offset", "timestamp"))
    steps = explode_transitions(distinct_records(msgs, time_col="ts"), "payload", ("partition", "offset"))
    probabilities = smoothed_probabilities(model, steps).select("transition", "probability")
    scored = steps.select("partition", "offset", transition_text().alias("transition")).join(probabilities, "transition")
    return scored.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("transitions"), F.sum(F.ln("probability")).alias("log_probability")
    )


class TransitionStore:
    """A stored transition table that new corpus lines can be folded into.

    Layout under ``root``: ``model/v=<n>`` holds the full table after update n,
    and ``lines/v=<n>`` the ids of the lines folded in by update n.  A line id
    already folded in is skipped, so applying the same lines twice changes
    nothing the second time.  The line ids are written last and complete an
    update: one that stopped before them is as if it never began.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version(self) -> int | None:
        try:
            row = self.spark.read.parquet(f"{self.root}/lines").agg(F.max("v").alias("v")).first()
        except AnalysisException:
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def table(self) -> DataFrame:
        v = self._version()
        if v is None:
            raise FileNotFoundError(f"no transition table under {self.root}")
        return self.spark.read.parquet(f"{self.root}/model/v={v}")

    def folded_lines(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/lines").where("line_id is not null").select("line_id")
        except AnalysisException:
            return self.spark.createDataFrame([], "line_id bigint")

    def fold(self, lines: DataFrame) -> DataFrame:
        """Fold lines (line_id, value) not yet folded in; returns the updated table."""
        v = self._version()
        fresh = lines.join(self.folded_lines(), "line_id", "left_anti")
        new_counts = transition_counts(fresh)
        counts = new_counts if v is None else merge_counts(self.table(), new_counts)
        nxt = 0 if v is None else v + 1
        with_probability(counts).write.mode("overwrite").parquet(f"{self.root}/model/v={nxt}")
        # A null id marks the update even if it had no new lines.
        done = fresh.select(F.col("line_id").cast("bigint")).unionByName(self.spark.createDataFrame([(None,)], "line_id bigint"))
        done.write.mode("overwrite").parquet(f"{self.root}/lines/v={nxt}")
        return self.table()


# ---------------------------------------------------------------- sampling


def sentences_from_lines(
    lines: DataFrame, walks: int = 1000, limit: int = 140, tries: int = 10, seed: int = 7
) -> DataFrame:
    """Sample sentences from the chain fitted to ``lines``: sentence_id, text."""
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    index, start = sampling_index(transition_counts(lines))
    # Written once to the checkpoint folder, then kept in memory: every
    # sampling step scans it, and a lost copy is re-read, not recomputed.
    index = index.checkpoint().persist()
    done = sample_walks(index, start, walks, limit, tries, seed)
    return first_fitting(done).select(F.col("walk").cast("bigint").alias("sentence_id"), "text")


def markov_sentences(
    spark: SparkSession, data_dir: str, walks: int = 1000, limit: int = 140, tries: int = 10, seed: int = 7
) -> DataFrame:
    """Short sentences sampled from the chain fitted to the corpus."""
    lines = corpus_lines(spark, table_path(data_dir, CORPUS))
    return sentences_from_lines(lines, walks, limit, tries, seed)


def tag_authors(sentences: DataFrame, roster: DataFrame, seed: int, include_authors: bool = True) -> DataFrame:
    """Give each sentence an author drawn uniformly from the roster names.

    The roster is numbered in name order without gathering it into one task,
    and joined by the drawn number; only its size passes through the driver.
    """
    if not include_authors:
        return sentences.select(
            F.col("sentence_id").alias("message_id"), F.lit(None).cast("string").alias("author"),
            F.col("text").alias("value"),
        )
    ensure_checkpoint_dir(sentences.sparkSession)
    size = roster.count()
    if size == 0:
        raise ValueError("the author roster is empty")
    numbered = rank_all(roster.select("name"), [F.col("name").asc()], "_rank").select(
        "name", (F.col("_rank") - 1).alias("_i")
    )
    drawn = sentences.withColumn(
        "_i", F.pmod(F.xxhash64(F.lit(seed), F.lit("author"), F.col("sentence_id")), F.lit(size))
    )
    return drawn.join(numbered.select("name", "_i"), "_i").select(
        F.col("sentence_id").alias("message_id"),
        F.col("name").alias("author"),
        F.concat(F.col("name"), F.lit(":"), F.col("text")).alias("value"),
    )


def generated_feed(
    spark: SparkSession,
    data_dir: str,
    messages: int = 1000,
    limit: int = 140,
    include_authors: bool = True,
    topic: str = SIGNED_TOPIC,
    target: str | KafkaTopics | None = None,
    seed: int = 11,
) -> DataFrame:
    """Fit the corpus chain, sample sentences, sign them, and publish them to a topic.

    Returns message_id, author, value for each published message.  Offline the
    topic is an archive folder, by default a fresh one under the checkpoint root.
    """
    lines = corpus_lines(spark, table_path(data_dir, CORPUS))
    sentences = sentences_from_lines(lines, messages, limit, 10, seed)
    signed = tag_authors(sentences, roster_names(spark, data_dir), seed, include_authors)
    run = new_run_dir(spark, "generated_feed")
    signed.write.mode("overwrite").parquet(f"{run}/messages")
    out = spark.read.parquet(f"{run}/messages")
    publish(as_records(out, topic), target or f"{run}/topic")
    return out


def generated_author_leaderboard(
    spark: SparkSession, data_dir: str, user: str = "orla", messages: int = 1000, seed: int = 11
) -> DataFrame:
    """Generate signed messages onto a topic, then keep one author's running top words from it."""
    from tagstream.plans.signed import author_leaderboard

    run = new_run_dir(spark, "generated_author_leaderboard")
    generated_feed(spark, data_dir, messages, target=f"{run}/topic", seed=seed)
    return author_leaderboard(
        spark, data_dir, user, None, feed_path=f"{run}/topic", run_dir=f"{run}/board",
        job="generated_author_leaderboard",
    )


def read_corpus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus line table (line_id, value)."""
    return read_table(spark, data_dir, CORPUS)


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as text lines (one ``value`` per line), spread over the cores."""
    return corpus_lines(spark, table_path(data_dir, CORPUS))


def tagged_corpus(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Every corpus line signed by a roster author drawn uniformly: line_id, author, value."""
    lines = read_table(spark, data_dir, CORPUS).select(F.col("line_id").alias("sentence_id"), F.col("value").alias("text"))
    tagged = tag_authors(lines, roster_names(spark, data_dir), seed)
    return tagged.select(F.col("message_id").alias("line_id"), "author", "value")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CORPUS_WORD_COUNTS_SQL = """
SELECT token, count(*)::BIGINT AS n FROM (SELECT unnest(string_split(value, ' ')) AS token FROM corpus_lines)
GROUP BY token
"""

MARKOV_TRANSITIONS_SQL = r"""
WITH w AS (
    SELECT regexp_extract_all(value, '[^ \t\n\r\f\x0B]+') AS words FROM corpus_lines
),
p AS (SELECT ['', ''] || words || [''] AS pad, len(words) AS m FROM w WHERE len(words) > 0),
t AS (SELECT pad[i + 1] AS word1, pad[i + 2] AS word2, pad[i + 3] AS "next" FROM p, range(0, m + 1) AS r(i)),
c AS (SELECT word1, word2, "next", count(*)::BIGINT AS n FROM t GROUP BY ALL)
SELECT word1, word2, "next", n, n / sum(n) OVER (PARTITION BY word1, word2) AS probability FROM c
"""

CORPUS_SCAN_SQL = "SELECT value FROM corpus_lines"

MESSAGE_CHAIN_SCORES_SQL = rf"""
WITH model AS ({MARKOV_TRANSITIONS_SQL}),
rec AS (
    SELECT "partition", "offset", regexp_extract_all(try(decode(value)), '[^ \t\n\r\f\x0B]+') AS words
    FROM text_feed WHERE topic = 'chatter'
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
pads AS (SELECT "partition", "offset", ['', ''] || words || [''] AS pad, len(words) AS m FROM rec WHERE len(words) > 0),
steps AS (
    SELECT "partition", "offset", pad[i + 1] AS word1, pad[i + 2] AS word2, pad[i + 3] AS "next"
    FROM pads, range(0, m + 1) AS r(i)
)
SELECT "partition", "offset", count(*), count(probability), sum(ln(probability))
FROM steps LEFT JOIN model USING (word1, word2, "next") GROUP BY ALL
"""

SMOOTHED_CHAIN_SCORES_SQL = rf"""
WITH model AS ({MARKOV_TRANSITIONS_SQL}),
rec AS (
    SELECT "partition", "offset", regexp_extract_all(try(decode(value)), '[^ \t\n\r\f\x0B]+') AS words
    FROM text_feed WHERE topic = 'chatter'
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
pads AS (SELECT "partition", "offset", ['', ''] || words || [''] AS pad, len(words) AS m FROM rec WHERE len(words) > 0),
steps AS (
    SELECT "partition", "offset", pad[i + 1] AS a, pad[i + 2] AS b, pad[i + 3] AS w FROM pads, range(0, m + 1) AS r(i)
),
m1 AS (SELECT "next" AS w, count(DISTINCT word2) AS c FROM model GROUP BY 1),
m2 AS (SELECT word2 AS b, "next" AS w, count(DISTINCT word1) AS c FROM model GROUP BY 1, 2),
t1 AS (SELECT sum(c) AS t, count(*) AS k FROM m1),
t2 AS (SELECT b, sum(c) AS t, count(*) AS k FROM m2 GROUP BY b),
t3 AS (SELECT word1 AS a, word2 AS b, sum(n) AS t, count(*) AS k FROM model GROUP BY 1, 2),
p1 AS (
    SELECT s.*, (greatest(coalesce(m1.c, 0) - 0.75::DOUBLE, 0) + 0.75::DOUBLE * t1.k / (t1.k + 1)) / t1.t AS p
    FROM steps s LEFT JOIN m1 USING (w), t1
),
p2 AS (
    SELECT p1.* EXCLUDE (p), CASE WHEN t2.t IS NULL THEN p ELSE (greatest(coalesce(m2.c, 0) - 0.75::DOUBLE, 0) + 0.75::DOUBLE * t2.k * p) / t2.t END AS p
    FROM p1 LEFT JOIN m2 USING (b, w) LEFT JOIN t2 USING (b)
),
p3 AS (
    SELECT p2.* EXCLUDE (p), CASE WHEN t3.t IS NULL THEN p ELSE (greatest(coalesce(m.n, 0) - 0.75::DOUBLE, 0) + 0.75::DOUBLE * t3.k * p) / t3.t END AS p
    FROM p2 LEFT JOIN model m ON m.word1 = a AND m.word2 = b AND m."next" = w LEFT JOIN t3 USING (a, b)
)
SELECT "partition", "offset", count(*), sum(ln(p)) FROM p3 GROUP BY ALL
"""
