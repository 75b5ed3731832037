import math

import numpy as np
import pytest

from tagstream.llm.whitening import embedding_components, fit_whitening, whiten

SCHEMA = "vec_id bigint, embedding array<double>, deviation string"


def check_components(rows, vectors):
    """Compare with eigenvectors of the covariance, formed in one matrix."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    distinct = np.array(sorted({tuple(p) for p in points.values()}))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions.T[::-1]
    signs = {}
    assert len(rows) == 4 * len(vectors)
    for r in rows:
        c, point = r["component"] - 1, np.array(points[r["vec_id"]])
        want = (point - sums / n) @ directions[c] / np.sqrt(values[c])
        sign = signs.setdefault(c, np.sign(want * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-8)
        assert r["n"] == n and r["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(point, sums))
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert 0 <= r["identity_error"] < 1e-9


def test_components_equal_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(64, 64)) * 0.8 ** np.arange(64)
    vectors = [(i, (rng.normal(size=64) @ mixed.T / 8).tolist()) for i in range(500)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(400)]  # a large group of copies counts once
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.inf], [math.nan] * 64]
    rows = [(*v, "x") for v in vectors] + [(5000 + i, v, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, SCHEMA).repartition(20).write.parquet(str(tmp_path / "embeddings.parquet"))
    check_components(embedding_components(spark, str(tmp_path)).collect(), vectors)


def test_few_directions(spark):
    flat = spark.createDataFrame([(i, [float(i % 7), 1.0 * (i % 2), 3.0], "") for i in range(40)], SCHEMA)
    model = fit_whitening(flat, dimensions=3)
    assert model.number == 14 and len(model.directions) == 2 and sum(model.explained) == pytest.approx(1)
    assert {len(r["whitened"]) for r in whiten(flat, model).collect()} == {2}
    same = flat.where("vec_id = 1")
    assert len(fit_whitening(same, dimensions=3).directions) == 0
    assert whiten(same, fit_whitening(same, dimensions=3)).collect()[0]["deviation"] == 0


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, "")], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_components(spark, str(tmp_path)).collect() == []
