"""The fading board and full-text search on small made-up feeds."""

import math
from datetime import datetime, timedelta, timezone

from tagstream.operators import search_index as searching
from tagstream.operators.search_index import BLOCK, build_index, search_index
from tagstream.plans import boards, search
from tests.test_waiting_jobs import write_feed


def board(spark, data_dir, **options):
    return [tuple(r) for r in boards.decaying_hashtag_board(spark, data_dir, **options).orderBy("rank").collect()]


def test_uses_fade_by_half_whatever_the_triggers(spark, tmp_path):
    d, parts = str(tmp_path / "data"), str(tmp_path / "run")
    week = 7 * 24 * 60
    write_feed(spark, f"{d}/text_feed.parquet", "chatter", [(0, "#old #old"), (week, "#a b"), (week + 10, "#b")])
    assert [t for _, t, _ in board(spark, d, run_dir=parts)] == ["#b", "#a", "#old"]
    # One late use, and a message without hashtags that moves the time on.
    write_feed(spark, f"{d}/text_feed.parquet", "chatter", [(week, "#a #c"), (week + 20, "plain")], 3)
    want = [(1, "#a", 0.5), (2, "#b", 0.5), (3, "#c", 0.25), (4, "#old", 2 * 2.0 ** -((week + 20) / 10))]
    for got in (board(spark, d, run_dir=parts), board(spark, d), board(spark, d, max_files_per_trigger=1)):
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(math.isclose(g[2], w[2], rel_tol=1e-9) for g, w in zip(got, want))
    assert board(spark, d, half_life=timedelta(minutes=10), k=1)[0][1] == "#a"


def test_search_equals_scoring_every_message(spark):
    filler = ["x y z"[: 1 + 2 * (i % 3)] for i in range(600)]
    texts = filler + ["fox", "fox fox den", "a fox in a den", "den", "fox  y"] + filler
    # Spread over many blocks, with a gap.
    rows = [(i % 2, i * BLOCK // 50, t) for i, t in enumerate(texts)]
    index = build_index(spark.createDataFrame(rows, "partition int, offset bigint, payload string"))
    n, mean = len(rows), sum(len(t.split(" ")) for t in texts) / len(rows)
    for search in ("fox den", "y", "y  fox", "nowhere"):
        scores = []
        for partition, offset, text in rows:
            words, score = text.split(" "), 0.0
            for token in set(search.split(" ")):
                d, f = sum(token in t.split(" ") for t in texts), words.count(token)
                score += math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
            if score:
                scores.append((-round(score, 9), partition, offset))
        got = sorted(search_index(index, [search], 5).collect(), key=lambda r: r["rank"])
        assert [(-round(r["score"], 9), r["partition"], r["offset"]) for r in got] == sorted(scores)[:5]
    assert search_index(index.limit(0), ["fox"]).collect() == []


def test_more_text_is_indexed_and_searched_by_more_tasks(spark, tmp_path, monkeypatch):
    texts = [(i, f"fox w{i}") for i in range(40)]
    write_feed(spark, f"{tmp_path}/text_feed.parquet", "chatter", texts)
    monkeypatch.setattr(searching, "TEXT_SHARE", 50, raising=False)
    monkeypatch.setattr(searching, "USES_SHARE", 10, raising=False)
    index = search.store_message_index(spark, str(tmp_path), f"{tmp_path}/index")
    assert len(index.inputFiles()) > 4
    assert [r["offset"] for r in search_index(index, ["fox"], 3).orderBy("rank").collect()] == [0, 1, 2]
