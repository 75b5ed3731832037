import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagstream.llm import toxicity
from tagstream.llm.recurrent import gradients, new_network


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in new_network(3, 4).items()}
    x, mask = rng.normal(size=(5, 6, 3)), np.ones((5, 6))
    mask[3:, 2] = 0
    label = np.array([0, 1, 1, 0, 1, 0.0])
    grad = gradients(net, x, mask, label)[1]
    for name, value in net.items():
        spot = tuple(0 for _ in value.shape)
        value[spot] += 1e-2
        up = gradients(net, x, mask, label)[0]
        value[spot] -= 2e-2
        down = gradients(net, x, mask, label)[0]
        value[spot] += 1e-2
        assert grad[name][spot] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=2e-4), name


def test_windows_cover_every_word():
    counts = np.array([0, 1, 48, 49, 72, 73, 500])
    first = np.concatenate([[0], np.cumsum(counts)])
    at, start = toxicity.windows(first)
    for i, n in enumerate(counts):
        own = at[start[i] : start[i + 1] if i + 1 < len(start) else None]
        assert sorted(set(own[own >= 0].tolist())) == list(range(first[i], first[i + 1]))


def test_held_out_documents_are_told_apart(spark, data_root):
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    assert len(rows) > 500
    assert rows.predicted[rows.toxic == 1].mean() > 0.7
    assert rows.predicted[rows.toxic == 0].mean() < 0.01


def test_odd_rows_and_empty_tables(spark):
    # Made up for the test: harmless words, and the same with one insult among them.
    rng = np.random.default_rng(0)
    harmless = [rng.choice(["good", "day", "to", "all", "of", "you"], rng.integers(1, 150)).tolist() for _ in range(400)]
    texts = pa.array([" ".join([*t[: len(t) // 2], *["fool"] * (i % 2), *t[len(t) // 2 :]]) for i, t in enumerate(harmless)])
    model = toxicity.fit(texts, np.arange(400) % 2)
    # The very long text hides one insult among harmless words.
    rows = [(1, None, 5), (2, "", 5), (None, "a fool", 5), (4, "good day " * 50_000 + "fool " + "day " * 50, 5), (4, "good", 5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity int")
    got = [r.toxicity for r in toxicity.score_texts(df, model).orderBy(F.length("text")).collect()]
    assert [s > 0.5 for s in got] == [False, False, False, True, True]
    assert toxicity.score_texts(df.limit(0), model).collect() == []
    untrained = toxicity.fit(pa.array([], pa.string()), np.array([]))
    assert all(r.toxicity < 0.5 for r in toxicity.score_texts(df, untrained).collect())
