"""Smoothed probabilities of the word chain, on a few made-up lines."""

import re
from itertools import product

import pytest

from tagstream.operators.markov import smoothed_probabilities, transition_counts, with_probability
from tagstream.plans.corpus import message_chain_scores, smoothed_chain_scores
from tests.tables import data_folder, envelope_rows


def test_every_context_sums_to_one(spark):
    lines = spark.createDataFrame([("a b a",), ("a b c",), ("b a",), ("a b a",)], "value string")
    counts = transition_counts(lines)
    contexts = [("", ""), ("", "a"), ("a", "b"), ("b", "b"), ("x", "a"), ("x", "y")]
    words = ["", "a", "b", "c", "unknown"]
    wanted = spark.createDataFrame([(a, b, w) for (a, b), w in product(contexts, words)], "word1 string, word2 string, next string")
    found = {tuple(r)[:3]: r["probability"] for r in smoothed_probabilities(counts, wanted).collect()}
    assert len(found) == 30 and min(found.values()) > 0
    for a, b in contexts:
        assert sum(found[a, b, w] for w in words) == pytest.approx(1)
    # By hand: 'a b' was followed by a twice and by c once.
    # 'b' led to a from two different words and to c from one; 'a' follows two different words of seven pairs.
    any_word = lambda c: (max(c - 0.75, 0) + 0.75 * 4 / 5) / 7
    after_b = lambda c, shorter: (max(c - 0.75, 0) + 0.75 * 2 * shorter) / 3
    assert found["a", "b", "a"] == pytest.approx((1.25 + 0.75 * 2 * after_b(2, any_word(2))) / 3)
    assert found["a", "b", "unknown"] == pytest.approx(0.75 * 2 * after_b(0, any_word(0)) / 3)
    assert found["x", "y", "a"] == pytest.approx(any_word(2))


def shuffle_keys(df) -> list[str]:
    """What each shuffle of the plan deals its rows out by; a shuffle that is used again counts once."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(?<!Reused)Exchange hashpartitioning\((.*), \d+\), ENSURE", plan)


def test_words_are_not_shuffled_as_columns_of_their_own(spark):
    lines = spark.createDataFrame([("a b a",), ("a b c",)], "value string")
    counts = transition_counts(lines)
    probabilities = smoothed_probabilities(counts, counts)
    for df in (counts, with_probability(counts), probabilities):
        assert shuffle_keys(df) and not [k for k in shuffle_keys(df) if re.search(r"word1#\d+, word2|word2#\d+, next", k)]


def test_transitions_keep_empty_and_odd_words(spark):
    # Made up: a null line, lines without words, and words with unusual characters.
    lines = spark.createDataFrame([(None,), ("",), (" \t ",), ("a",), ("a",), ("\u00a0 a\u3000b\tc",)], "value string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in with_probability(transition_counts(lines)).collect()}
    assert found == {
        ("", "", "a"): (2, 2 / 3), ("", "", "\u00a0"): (1, 1 / 3), ("", "a", ""): (2, 1.0),
        ("", "\u00a0", "a\u3000b"): (1, 1.0), ("\u00a0", "a\u3000b", "c"): (1, 1.0), ("a\u3000b", "c", ""): (1, 1.0),
    }


def test_a_repeated_transition_counts_each_time_in_a_message(spark):
    messages = envelope_rows(["a b a b a b", "a b", None, "  ", b"\xff"], "chatter")
    copies = messages[:1]
    folder = data_folder(spark, text_rows=messages + copies, corpus=["a b a", "b c"])
    found = {r["offset"]: r for r in smoothed_chain_scores(spark, folder).collect()}
    assert {k: r["transitions"] for k, r in found.items()} == {0: 7, 1: 3}
    assert found[0]["log_probability"] < found[1]["log_probability"] < 0


def test_messages_are_scored_by_whole_transitions(spark):
    # Made up: the second message shares words with the corpus, but no three in a row.
    messages = envelope_rows(["a b a", "b b c", None, "  "], "chatter")
    scores = message_chain_scores(spark, data_folder(spark, text_rows=messages + messages[:1], corpus=["a b a", "a b a"]))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a large chain is shuffled
    try:
        assert not [k for k in shuffle_keys(scores) if "word" in k]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert {tuple(r)[1:] for r in scores.collect()} == {(0, 4, 4, 0.0), (1, 4, 0, None)}
