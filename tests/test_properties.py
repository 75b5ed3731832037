"""Properties of the text rules over generated strings, checked in one Spark job per example."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagstream.functions.text import author_of, body_of, is_ascii, space_count, tokens
from tagstream.operators.markov import line_words

# Messages built from the characters that matter to the rules, plus arbitrary text.
ALPHABET = st.sampled_from(list(" \t\n\r:#@aZé日😀\x0b\x0c,"))
MESSAGES = st.lists(st.one_of(st.text(ALPHABET, max_size=30), st.text(max_size=20)), min_size=1, max_size=12)


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@settings(max_examples=20, deadline=None)
@given(MESSAGES)
def test_tokens_are_spaces_plus_one_and_rejoin(spark, values):
    rows = _frame(spark, values).select(
        "i", tokens("v").alias("t"), space_count("v").alias("s")
    ).collect()
    for r in rows:
        assert len(r["t"]) == r["s"] + 1 == values[r["i"]].count(" ") + 1
        assert " ".join(r["t"]) == values[r["i"]]


@settings(max_examples=20, deadline=None)
@given(MESSAGES)
def test_author_and_body_rejoin(spark, values):
    rows = _frame(spark, values).select("i", author_of("v").alias("a"), body_of("v").alias("b")).collect()
    for r in rows:
        v = values[r["i"]]
        if ":" in v:
            assert ":" not in r["a"] and r["a"] + ":" + r["b"] == v
        else:
            assert r["a"] is None and r["b"] is None


@settings(max_examples=20, deadline=None)
@given(MESSAGES)
def test_ascii_rule_matches_code_points(spark, values):
    rows = _frame(spark, values).select("i", is_ascii("v").alias("ok")).collect()
    for r in rows:
        assert r["ok"] == values[r["i"]].isascii()


@settings(max_examples=20, deadline=None)
@given(MESSAGES)
def test_chain_words_split_on_the_six_separators(spark, values):
    rows = _frame(spark, values).select("i", line_words("v").alias("w")).collect()
    for r in rows:
        assert list(r["w"]) == re.findall(r"[^ \t\n\r\f\x0b]+", values[r["i"]])


def test_every_token_counted_once(spark):
    values = ["a  b", "", " ", "x\ty z"]
    n = _frame(spark, values).select(F.explode(tokens("v"))).count()
    assert n == sum(v.count(" ") + 1 for v in values)
