"""Following reposts to their statuses, attention between names, and the joint boards."""

import math
import os
from itertools import combinations

import pytest

from tagstream.operators import links as linking
from tagstream.operators.links import attention_scores, chain_ends, triangle_counts
from tagstream.plans import boards, signed, topic_counts, tweets


def test_chains_end_at_their_first_source_and_loops_nowhere(spark, tmp_path):
    long_chain = [(i, i - 1) for i in range(101, 141)]  # 100 has no source
    loops = [(1, 1), (2, 3), (3, 2), (4, 2)]
    links = spark.createDataFrame(long_chain + loops, "id bigint, source bigint")
    ends = {tuple(r) for r in chain_ends(links, str(tmp_path)).collect()}
    assert ends == {(i, 100, i - 100) for i in range(101, 141)}
    assert chain_ends(links.limit(0), str(tmp_path / "none")).count() == 0


def exact_scores(edges, damping=0.85):
    names = sorted({n for a, b, _ in edges for n in (a, b)})
    score = dict.fromkeys(names, 1 / len(names))
    for _ in range(400):
        new = dict.fromkeys(names, (1 - damping) / len(names))
        for name in names:
            out = [(b, w) for a, b, w in edges if a == name and b != name] or [(b, 1) for b in names]
            total = sum(w for _, w in out)
            for b, w in out:
                new[b] += damping * score[name] * w / total
        score = new
    return score


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 1), ("b", "a", 2), ("c", "a", 1), ("c", "c", 9), ("d", "d", 1), ("e", "b", 3), ("e", "f", 1)],
        [("hub", f"n{i}", i + 1) for i in range(5)] + [(f"n{i}", "hub", 1) for i in range(5)],
        [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("x", "a", 1)],
        [("a", "a", 1)],
    ],
)
def test_attention_is_close_to_the_exact_solution(spark, tmp_path, edges):
    df = spark.createDataFrame(edges, "author string, mentioned string, mentions bigint")
    got = dict(attention_scores(df, str(tmp_path)).collect())
    want = exact_scores(edges)
    assert got.keys() == want.keys() and math.isclose(sum(got.values()), 1, rel_tol=1e-9)
    assert all(math.isclose(got[n], want[n], rel_tol=1e-3) for n in want)


def test_live_boards_equal_the_single_boards(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    got = sorted(tuple(r) for r in boards.live_topic_boards(spark, data_dir).collect())
    single = {
        "hashtags": topic_counts.top_hashtags(spark, data_dir),
        "author_words": signed.author_top_words(spark, data_dir),
        "tweet_hashtags": tweets.top_status_hashtags(spark, data_dir),
    }
    assert got == sorted((name, *r) for name, board in single.items() for r in board.collect())
    assert "UTC\nhashtags\n  (1, " in capsys.readouterr().out


def test_triangles_of_a_small_graph(spark, tmp_path):
    # a, b, c, d all know each other; e knows only a; f mentions itself alone.
    rows = [("a", "b"), ("b", "a"), ("c", "a"), ("a", "d"), ("b", "c"), ("d", "b"), ("c", "d"), ("c", "d"), ("e", "a"), ("f", "f")]
    edges = spark.createDataFrame(rows, "author string, mentioned string")
    got = {tuple(r) for r in triangle_counts(edges, str(tmp_path / "some")).collect()}
    assert got == {("a", 4, 3, 0.5), ("b", 3, 3, 1.0), ("c", 3, 3, 1.0), ("d", 3, 3, 1.0), ("e", 1, 0, None), ("f", 0, 0, None)}
    assert triangle_counts(edges.limit(0), str(tmp_path / "none")).collect() == []


def test_triangles_are_found_without_shuffling_pairs_of_links(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linking, "GROUP", 300, raising=False)  # several colours
    names = [f"n{i}" for i in range(40)]
    rows = [(a, b) for i, (a, b) in enumerate(combinations(names, 2)) if i % 7]
    tied = {frozenset(r) for r in rows}
    want = dict.fromkeys(names, 0)
    for three in combinations(names, 3):
        if all(frozenset(p) in tied for p in combinations(three, 2)):
            for name in three:
                want[name] += 1
    got = triangle_counts(spark.createDataFrame(rows, "author string, mentioned string"), str(tmp_path))
    assert {r["name"]: r["triangles"] for r in got.collect()} == want
    assert "FlatMapGroupsInPandas" in got._jdf.queryExecution().optimizedPlan().toString()
