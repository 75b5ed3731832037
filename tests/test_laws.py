"""Laws and error bounds of the approximate and open-ended jobs, against brute force."""

import math
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagstream.functions.text import tokens
from tagstream.plans import corpus, feeds, topic_counts, tweets
from tagstream.plans.topic_counts import topic_messages
from tests.support import as_multiset, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_heavy_hitters_within_bounds(spark, data_dir):
    exact = {r["token"]: r["n"] for r in topic_counts.running_hashtag_counts(spark, data_dir).collect()}
    total = sum(exact.values())
    got = {r["token"]: r["n"] for r in topic_counts.approx_hashtag_heavy_hitters(spark, data_dir).collect()}
    for token, c in exact.items():
        if c >= 0.01 * total:
            assert token in got
        if c < 0.009 * total:
            assert token not in got
    for token, n in got.items():
        assert exact[token] <= n <= exact[token] + 0.001 * total


def test_distinct_tokens_per_window_within_five_percent(spark, data_dir):
    msgs = topic_messages(spark, data_dir)
    exact = {
        r["w"]: (r["records"], 0)
        for r in msgs.groupBy(F.window("ts", "60 seconds").start.alias("w")).agg(
            F.count(F.lit(1)).alias("records")
        ).collect()
    }
    distinct = {
        r["w"]: r["d"]
        for r in msgs.select(F.window("ts", "60 seconds").start.alias("w"), F.explode(tokens("payload")).alias("t"))
        .groupBy("w").agg(F.count_distinct("t").alias("d")).collect()
    }
    got = topic_counts.approx_distinct_tokens_per_window(spark, data_dir).collect()
    assert {r["window_start"] for r in got} == set(exact)
    for r in got:
        assert r["records"] == exact[r["window_start"]][0]
        d = distinct[r["window_start"]]
        assert r["distinct_estimate"] >= 1 and abs(r["distinct_estimate"] - d) <= 0.05 * d


def test_reach_within_five_percent(spark, data_dir):
    exact = {r["hashtag"]: len(r["people"]) for r in tweets.running_hashtag_participants(spark, data_dir).collect()}
    uses = {r["hashtag"]: r["uses"] for r in tweets.top_status_hashtags(spark, data_dir, k=10**6).collect()}
    got = tweets.hashtag_reach_approx(spark, data_dir).collect()
    assert {r["hashtag"] for r in got} == set(exact)
    for r in got:
        assert r["uses"] == uses[r["hashtag"]]
        assert r["people_estimate"] >= 1 and abs(r["people_estimate"] - exact[r["hashtag"]]) <= 0.05 * exact[r["hashtag"]]


def test_people_of_every_level_within_five_percent(spark, data_dir):
    exact = {r[:3]: r[3] for r in as_multiset(duck_rows(tweets.HASHTAG_PEOPLE_LEVELS_SQL, data_dir))}
    got = {r[:3]: r[3] for r in as_multiset(spark_rows(tweets.hashtag_people_rollup(spark, data_dir)))}
    assert got.keys() == exact.keys()
    for group, people in exact.items():
        assert abs(got[group] - people) <= max(1, 0.05 * people)


def test_payload_quantiles_rank_error(spark, data_dir):
    replay = feeds.all_records(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])
    lengths = {}
    for r in replay.select("topic", F.length(F.try_validate_utf8(F.col("value").cast("string"))).alias("l")).where("l IS NOT NULL").collect():
        lengths.setdefault(r["topic"], []).append(r["l"])
    got = feeds.payload_length_quantiles(spark, data_dir).collect()
    by_topic = {}
    for r in got:
        ls = sorted(lengths[r["topic"]])
        m = len(ls)
        lo = max(0, math.floor((r["q"] - 0.01) * m) - 1)
        hi = min(m - 1, math.ceil((r["q"] + 0.01) * m))
        assert ls[lo] <= r["length"] <= ls[hi]
        by_topic.setdefault(r["topic"], []).append((r["q"], r["length"]))
    for rows in by_topic.values():
        values = [length for _, length in sorted(rows)]
        assert values == sorted(values)


def test_watermarked_windows_are_exact_when_nothing_is_late(spark, data_dir):
    got = {(r["window_start"], r["token"]): r["n"] for r in topic_counts.watermarked_hashtag_counts(spark, data_dir).collect()}
    msgs = topic_messages(spark, data_dir)
    exact = {
        (r["w"], r["token"]): r["n"]
        for r in msgs.select(F.window("ts", "10 seconds").start.alias("w"), F.explode(tokens("payload")).alias("token"))
        .where(F.col("token").contains("#")).groupBy("w", "token").count().withColumnRenamed("count", "n").collect()
    }
    assert got and all(exact[key] == n for key, n in got.items())


def test_sentences_obey_the_chain(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(os.path.join(data_dir, "corpus_lines.parquet"))
    model = {(r["word1"], r["word2"], r["next"]) for r in corpus.markov_transitions(spark, data_dir).collect()}
    first = sorted(tuple(r) for r in corpus.markov_sentences(spark, data_dir, walks=100, seed=3).collect())
    assert first and all(0 <= sid < 100 for sid, _ in first)
    for _, text in first:
        assert 1 <= len(text) <= 140
        words = ["", ""] + text.split(" ") + [""]
        assert all((words[i], words[i + 1], words[i + 2]) in model for i in range(len(words) - 2))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in corpus.markov_sentences(spark, data_dir, walks=100, seed=3).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == first
    assert lines.count() > 0


def test_generated_feed_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    roster = {r["name"] for r in spark.read.parquet(os.path.join(data_dir, "roster.parquet")).collect()}
    rows = corpus.generated_feed(spark, data_dir, messages=200).collect()
    assert rows and all(0 <= r["message_id"] < 200 for r in rows)
    for r in rows:
        author, sentence = r["value"].split(":", 1)
        assert author == r["author"] and author in roster and 1 <= len(sentence) <= 140


def test_generated_leaderboard_matches_its_feed(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    board = [tuple(r) for r in corpus.generated_author_leaderboard(spark, data_dir, messages=200).orderBy("rank").collect()]
    feed = corpus.generated_feed(spark, data_dir, messages=200)
    body = F.expr("substr(value, instr(value, ':') + 1)")
    bodies = feed.where(F.lower("author") == "orla").select(F.explode(tokens(body)).alias("token"))
    counts = bodies.groupBy("token").count().withColumnRenamed("count", "n")
    w = Window.orderBy(F.col("n").desc(), F.col("token").asc())
    want = [tuple(r) for r in counts.select(F.row_number().over(w).alias("rank"), "token", "n").where("rank <= 10").collect()]
    assert board == want


def test_plans_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for df in (
        topic_counts.top_hashtags_batch(spark, data_dir),
        topic_counts.window_top_words(spark, data_dir),
        tweets.hashtag_people_counts(spark, data_dir),
        corpus.corpus_word_counts(spark, data_dir),
        feeds.offset_gaps(spark, data_dir),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_filter_reaches_the_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = topic_counts.top_hashtags_batch(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "EqualTo(topic,chatter)" in pushed
    # Only the columns the job needs are read: no key, and no timestamp for an all-time count.
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_no_raw_document_is_shuffled(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    explain = spark.sparkContext._jvm.PythonSQLUtils.explainString
    for job in (tweets.hashtag_people_counts, tweets.mention_graph, tweets.statuses_per_author, feeds.payload_length_quantiles):
        plan = explain(job(spark, data_dir)._jdf.queryExecution(), "formatted")
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert inputs and not re.search(r"\b(value|payload|j)#", " ".join(inputs))


def test_preview_shows_first_rows_of_each_trigger(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    preview = topic_counts.preview_word_counts(spark, data_dir).collect()
    exact = {(r["window_start"], r["token"]): r["n"] for r in topic_counts.word_counts(spark, data_dir).collect()}
    assert preview
    by_batch = {}
    for r in preview:
        by_batch.setdefault(r["batch_id"], []).append(r)
        assert exact[(r["window_start"], r["token"])] == r["n"]
    for rows in by_batch.values():
        assert sorted(r["line"] for r in rows) == list(range(1, len(rows) + 1)) and len(rows) <= 10
        ordered = sorted(rows, key=lambda r: r["line"])
        keys = [(r["window_start"], r["token"]) for r in ordered]
        assert keys == sorted(keys) == sorted(exact)[: len(keys)]


def test_tagged_corpus_round_trips(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    roster = {r["name"] for r in spark.read.parquet(os.path.join(data_dir, "roster.parquet")).collect()}
    lines = {r["line_id"]: r["value"] for r in spark.read.parquet(os.path.join(data_dir, "corpus_lines.parquet")).collect()}
    tagged = corpus.tagged_corpus(spark, data_dir).collect()
    assert len(tagged) == len(lines)
    for r in tagged:
        assert r["author"] in roster and r["value"] == r["author"] + ":" + lines[r["line_id"]]
