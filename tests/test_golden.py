"""Golden cases on small made-up rows: tokens, authors, tweets, windows, envelopes, chains.

All message texts, names and JSON documents below are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagstream.plans import corpus, feeds, signed, topic_counts, tweets
from tests.tables import as_dict, data_folder, envelope_rows, write_feed

PLAIN = ["go Go go", " a  b ", "", "#x C# #x #x, #", "t\t#y @ann a@b", "#café", None]


@pytest.fixture(scope="module")
def plain_dir(spark):
    rows = envelope_rows(PLAIN, "chatter")
    rows.append(rows[0])  # a copy written twice by the archiving sink
    rows += envelope_rows([b"\xff\x61", b"\xc3"], "chatter", start_offset=100)  # invalid UTF-8
    rows += envelope_rows(["#x other topic"], "chatter_signed", start_offset=200)
    return data_folder(spark, text_rows=rows)


def test_tokens_keep_case_spaces_and_punctuation(spark, plain_dir):
    got = {r["token"]: r["n"] for r in topic_counts.word_counts(spark, plain_dir).collect()}
    assert got == {"go": 2, "Go": 1, "": 4, "a": 1, "b": 1, "#x": 2, "C#": 1, "#x,": 1, "#": 1,
                   "t\t#y": 1, "@ann": 1, "a@b": 1, "#café": 1}


def test_hashtag_and_mention_tokens(spark, plain_dir):
    tags = as_dict(topic_counts.running_hashtag_counts(spark, plain_dir))
    assert tags == {"#x": 2, "C#": 1, "#x,": 1, "#": 1, "t\t#y": 1, "#café": 1}
    mentions = as_dict(topic_counts.running_mention_counts(spark, plain_dir))
    assert mentions == {"@ann": 1, "a@b": 1}


def test_leaderboard_order_and_ties(spark, plain_dir):
    board = [tuple(r) for r in topic_counts.top_hashtags(spark, plain_dir).orderBy("rank").collect()]
    assert board == [(1, "#x", 2), (2, "#", 1), (3, "#café", 1), (4, "#x,", 1), (5, "C#", 1), (6, "t\t#y", 1)]


def test_full_ranking_numbers_every_row(spark, plain_dir):
    ranked = [tuple(r) for r in topic_counts.ranked_hashtag_totals(spark, plain_dir).orderBy("rank").collect()]
    assert [r[0] for r in ranked] == list(range(1, 7))
    assert ranked[0] == (1, "#x", 2)


def test_seed_counts_once(spark, plain_dir):
    got = as_dict(topic_counts.running_word_counts(spark, plain_dir))
    assert got["hello"] == 1 and got["world"] == 1 and got["go"] == 2


SIGNED = ["Orla:hi #x", "ORLA:hi at 12:30", "Orla:", "Orla: hi", "Bexley:hi Orla", " Orla:no", "Orlando:no", "Orla"]


@pytest.fixture(scope="module")
def signed_dir(spark):
    return data_folder(spark, text_rows=envelope_rows(SIGNED, "chatter_signed"))


def test_author_top_words(spark, signed_dir):
    board = [tuple(r) for r in signed.author_top_words(spark, signed_dir, "orla").orderBy("rank").collect()]
    assert board == [(1, "hi", 3), (2, "", 2), (3, "#x", 1), (4, "12:30", 1), (5, "at", 1)]
    tags = [tuple(r) for r in signed.author_top_hashtags(spark, signed_dir, "ORLA").collect()]
    assert tags == [(1, "#x", 1)]


def test_unknown_user_fails_before_starting(spark, signed_dir):
    with pytest.raises(ValueError):
        signed.author_top_words(spark, signed_dir, "Orlando")


def test_signed_rejects_and_unknown_authors(spark, signed_dir):
    rejects = {r["offset"]: (r["author"], r["reason"]) for r in signed.signed_message_rejects(spark, signed_dir).collect()}
    assert rejects == {5: (" Orla", "unknown_author"), 6: ("Orlando", "unknown_author"), 7: (None, "no_colon")}
    unknown = as_dict(signed.unknown_authors(spark, signed_dir), "author", "messages")
    assert unknown == {" Orla": 1, "Orlando": 1}


def test_roster_activity_includes_silent_authors(spark, signed_dir):
    rows = {r["name"]: (r["messages"], r["tokens"]) for r in signed.author_roster_activity(spark, signed_dir).collect()}
    assert rows["Orla"] == (4, 8)
    assert rows["Bexley"] == (1, 2)
    assert rows["Wendel"] == (0, 0)


def test_signed_messages_round_trip(spark, signed_dir):
    for r in signed.signed_messages(spark, signed_dir).collect():
        assert r["author"] + ":" + r["body"] == SIGNED[r["offset"]]


TWEETS = [
    '{"user":{"screen_name":"ann"},"entities":{"hashtags":[{"text":"x"},{"text":"y"}],"user_mentions":[{"screen_name":"bob"}]}}',
    '{"user":{"screen_name":"bob"},"entities":{"hashtags":[{"text":"x"},{"text":"x"}],"user_mentions":[]},"id":2}',
    '{"user":{"screen_name":"zoë"},"entities":{"hashtags":[{"text":"café"},{"text":"X"}],"user_mentions":[]}}',
    '{"user":{"screen_name":"a@b"},"entities":{"hashtags":[{"text":"z"}],"user_mentions":[]}}',
    '{"user":{"screen_name":"cy"},"entities":{"hashtags":[{"text":"日本"}],"user_mentions":[]}}',
    '{"user":{"screen_name":"cy"},"entities":{"hashtags":[],"user_mentions":[{"screen_name":"ann"}]}}',
    '{"user":{"screen_name":"cy"},"entities":{"hashtags":[{"text":"x"}]}}',
    '{"user":{"screen_name":"cy"},"entities":{"hashtags":[{"text":"x"},{}],"user_mentions":[]}}',
    '{"user":{"screen_name":"cy"},"entities":{"hashtags":[{"text":"x"}],"user_mentions":[{}]}}',
    '{"entities":{"hashtags":[{"text":"x"}],"user_mentions":[{"screen_name":"cy"}]}}',
    '{"delete":{}}',
    '{"entities":null}',
    '{oops',
    None,
    '{"user":{"screen_name":"ann"},"entities":{"hashtags":[{"text":"x"}],"user_mentions":[]}} tail',
]


@pytest.fixture(scope="module")
def tweet_dir(spark):
    return data_folder(spark, tweet_rows=envelope_rows(TWEETS, "tweets"))


def test_hashtag_summary(spark, tweet_dir):
    got = sorted((r["hashtag"], r["n"], list(r["people"]))
                 for r in tweets.running_hashtag_participants(spark, tweet_dir).collect())
    assert got == [("#X", 1, ["zoë"]), ("#x", 3, ["@bob", "ann", "bob"]), ("#y", 1, ["@bob", "ann"]), ("#z", 0, ["a@b"])]


def test_trending_threshold_and_rank(spark, tweet_dir):
    got = [r["hashtag"] for r in tweets.running_trending_hashtags(spark, tweet_dir, threshold=1).orderBy("rank").collect()]
    assert got == ["#x", "#X", "#y"]


def test_reject_reasons(spark, tweet_dir):
    got = {r["offset"]: r["reason"] for r in tweets.tweet_rejects(spark, tweet_dir).collect()}
    # Offset 4 is usable: its only hashtag is not ASCII, which the participation jobs drop later.
    assert got == {5: "no_hashtags", 6: "missing_field", 7: "missing_field", 8: "missing_field",
                   9: "missing_field", 10: "missing_field", 11: "missing_field", 12: "not_json",
                   13: "null_value", 14: "not_json"}


def test_entities_and_rejects_partition_records(spark, tweet_dir):
    ok = {r["offset"] for r in tweets.tweet_entities(spark, tweet_dir).collect()}
    bad = {r["offset"] for r in tweets.tweet_rejects(spark, tweet_dir).collect()}
    assert ok | bad == set(range(len(TWEETS))) and not ok & bad


def test_cooccurrence_counts_distinct_pairs(spark, tweet_dir):
    got = {(r["tag_a"], r["tag_b"]): r["statuses"] for r in tweets.hashtag_cooccurrence(spark, tweet_dir).collect()}
    assert got == {("#x", "#y"): 1}


def test_window_boundaries(spark):
    rows = envelope_rows([(0, "#a"), (5, "#a"), (9.5, "#a"), (10, "#a"), (31, "#b")], "chatter")
    folder = data_folder(spark, text_rows=rows)
    ten = sorted((r["window_start"].timestamp(), r["token"], r["n"]) for r in topic_counts.word_counts(spark, folder).collect())
    base = 1704067200.0
    assert ten == [(base, "#a", 3), (base + 10, "#a", 1), (base + 30, "#b", 1)]
    five = sorted((r["window_start"].timestamp(), r["n"]) for r in topic_counts.hashtag_counts(spark, folder).collect())
    assert five == [(base, 1), (base + 5, 2), (base + 10, 1), (base + 30, 1)]


def test_envelope_payloads_and_quarantine(spark):
    values = [bytes.fromhex("2361"), bytes.fromhex("c3a9"), b"", bytes.fromhex("ff61"), None]
    folder = data_folder(spark, text_rows=envelope_rows(values, "chatter_signed"))
    payloads = sorted(r["payload"] for r in feeds.topic_replay(spark, folder).collect())
    assert payloads == ["", "#a", "é"]
    reasons = {r["offset"]: r["reason"] for r in feeds.payload_quarantine(spark, folder).collect()}
    assert reasons == {3: "invalid_utf8", 4: "null_value"}


CORPUS = ["a b c", "a b d", "a  b c", ""]


def test_transitions(spark):
    folder = data_folder(spark, corpus=CORPUS)
    got = sorted((r["word1"], r["word2"], r["next"], r["n"]) for r in corpus.markov_transitions(spark, folder).collect())
    assert got == [("", "", "a", 3), ("", "a", "b", 3), ("a", "b", "c", 2), ("a", "b", "d", 1),
                   ("b", "c", "", 2), ("b", "d", "", 1)]


def test_sentences_follow_the_chain(spark):
    folder = data_folder(spark, corpus=CORPUS)
    texts = [r["text"] for r in corpus.markov_sentences(spark, folder, walks=200).collect()]
    assert len(texts) == 200 and set(texts) <= {"a b c", "a b d"}
    share = texts.count("a b c") / len(texts)
    assert 0.5 < share < 0.8  # odds of 2 to 1
    assert corpus.markov_sentences(spark, folder, walks=50, limit=4).count() == 0


def test_restart_resumes_running_totals(spark):
    folder = data_folder(spark)
    feed = tempfile.mkdtemp(prefix="tagstream-feed-")
    batches = [["hello #a #b", "#a"], ["#b #b"], ["#a hello"]]
    expected = [{"hello": 2, "world": 1, "#a": 2, "#b": 1}, {"hello": 2, "world": 1, "#a": 2, "#b": 3},
                {"hello": 3, "world": 1, "#a": 3, "#b": 3}]
    run = os.path.join(tempfile.mkdtemp(prefix="tagstream-run-"), "job")
    offset = 0
    for batch, want in zip(batches, expected):
        write_feed(spark, os.path.join(feed, f"b{offset}"), envelope_rows(batch, "chatter", start_offset=offset))
        offset += len(batch)
        got = as_dict(topic_counts.running_word_counts(spark, folder, run_dir=run, feed_path=f"{feed}/*/*.parquet"))
        assert got == want


def test_per_trigger_counts_sum_to_totals(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    feed = tempfile.mkdtemp(prefix="tagstream-feed-")
    src = spark.read.parquet(os.path.join(data_dir, "text_feed.parquet"))
    for i in range(3):
        src.where(F.pmod("offset", F.lit(3)) == i).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    per = topic_counts.per_trigger_counts(spark, data_dir, "#", feed_path=f"{feed}/*/*.parquet",
                                          max_files_per_trigger=1, preview=0)
    assert per.select("batch_id").distinct().count() == 3
    summed = {r["token"]: r["n"] for r in per.groupBy("token").agg(F.sum("n").alias("n")).collect()}
    assert summed == as_dict(topic_counts.running_hashtag_counts(spark, data_dir))


def test_windowed_stream_over_many_triggers_equals_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    feed = tempfile.mkdtemp(prefix="tagstream-feed-")
    src = spark.read.parquet(os.path.join(data_dir, "text_feed.parquet"))
    # Three archive files, each holding records from the whole hour, so later
    # triggers update windows that earlier triggers already wrote.
    for i in range(3):
        src.where(F.pmod("offset", F.lit(3)) == i).coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))
    streamed = topic_counts.windowed_counts(
        spark, data_dir, "#", "10 seconds", preview=0, feed_path=f"{feed}/*/*.parquet", max_files_per_trigger=1
    )
    got = {(r["window_start"], r["token"]): r["n"] for r in streamed.collect()}
    msgs = topic_counts.topic_messages(spark, data_dir)
    batch = topic_counts.windowed_token_counts(
        topic_counts.explode_tokens(msgs, "payload", "#", keep=["ts"]), "10 seconds"
    )
    want = {(r["window_start"], r["token"]): r["n"] for r in batch.collect()}
    assert got == want


def test_changelog_compaction_keeps_the_newest_rows(spark):
    from tagstream.streaming.runner import ChangelogSink

    path = os.path.join(tempfile.mkdtemp(prefix="tagstream-log-"), "t")
    sink = ChangelogSink(path, ["token"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, "token string, n bigint"), i)
    assert os.path.isdir(path + "_compacted/upto=2") and os.path.isdir(path + "_compacted/upto=4")
    assert as_dict(sink.current(spark)) == {"a": 3, "b": 5, "c": 1}
    again = ChangelogSink(path, ["token"], compact_every=2)
    again(spark.createDataFrame([("a", 4)], "token string, n bigint"), 5)
    assert as_dict(again.current(spark)) == {"a": 4, "b": 5, "c": 1}


def test_sessions_cross_chunks_and_break_after_the_gap(spark):
    doc = '{"user":{"screen_name":"%s"},"entities":{"hashtags":[{"text":"t"}],"user_mentions":[]}}'
    times = [0, 59, 61, 361, 662]  # 300 s apart is one session, 301 s starts a new one
    rows = envelope_rows([(t, doc % "ann") for t in times] + [(30, doc % "bob")], "tweets")
    folder = data_folder(spark, tweet_rows=rows)
    got = sorted(
        (r["author"], r["session_start"].timestamp() - 1704067200, r["session_end"].timestamp() - 1704067200,
         r["statuses"], r["hashtag_uses"])
        for r in tweets.author_sessions(spark, folder).collect()
    )
    assert got == [("ann", 0, 361, 4, 4), ("ann", 662, 662, 1, 1), ("bob", 30, 30, 1, 1)]


def test_lateness_bound_keeps_results_when_nothing_is_that_late(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    bounded = topic_counts.windowed_counts(spark, data_dir, "#", "5 seconds", preview=0, lateness="2 hours")
    unbounded = topic_counts.hashtag_counts(spark, data_dir)
    assert sorted(tuple(r) for r in bounded.collect()) == sorted(tuple(r) for r in unbounded.collect())
    people = tweets.hashtag_participants(spark, data_dir, preview=0, lateness="2 hours")
    plain = tweets.hashtag_participants(spark, data_dir, preview=0)
    assert sorted((r[0], r[1], r[2], tuple(r[3])) for r in people.collect()) == sorted(
        (r[0], r[1], r[2], tuple(r[3])) for r in plain.collect()
    )


def test_parsed_tables_do_not_grow_on_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    run = os.path.join(tempfile.mkdtemp(prefix="tagstream-run-"), "entities")
    first = tweets.tweet_entities(spark, data_dir, run_dir=run).count()
    again = tweets.tweet_entities(spark, data_dir, run_dir=run)
    assert again.count() == first == again.select("partition", "offset").distinct().count()


def test_copy_free_table_does_not_grow_on_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    run = os.path.join(tempfile.mkdtemp(prefix="tagstream-run-"), "records")
    first = feeds.distinct_records(spark, data_dir, run_dir=run).count()
    again = feeds.distinct_records(spark, data_dir, run_dir=run)
    assert again.count() == first == again.select("topic", "partition", "offset").distinct().count()
