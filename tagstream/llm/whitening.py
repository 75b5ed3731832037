"""Whitening of vectors: uncorrelated components of equal variance, strongest first.

Copies would pull the components towards themselves, so a model is fitted on each distinct
vector once.  Tasks reduce their centred rows, block by block, to a triangular factor with
the same singular values (Demmel et al., *Communication-optimal parallel and sequential QR*,
2012).  Factors are rows again and are reduced together, until one small matrix reaches the
driver.  Covariances are never formed, so weak components keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.bidiagonal import right_singular_vectors
from tagstream.llm.rows import stored
from tagstream.llm.vectors import scaled, usable_vectors
from tagstream.sources.tables import read_table

COMPONENTS = 4
DIMENSIONS = 64
#: Vector entries become floor(SCALE * entry), by which copies are told.
SCALE = 256
#: Largest scaled entry; it fits 32 bits.
MOST = 2**30
#: Tasks that reduce the factors of all others, and rows that a block adds to a factor.
REDUCERS = 16
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted model: ``directions`` has one row for each component."""

    number: int  # distinct vectors
    sums: np.ndarray  # of their scaled entries, by dimension
    directions: np.ndarray
    explained: list[float]  # share of the whole variance
    identity_error: float  # largest error in the covariance of the whitened vectors

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (points - self.sums / self.number) @ self.directions.T


def _points(column: pa.Array, size: int) -> np.ndarray:
    """Scaled vectors that were stored as bytes."""
    data = np.frombuffer(b"".join(column.to_pylist()), "<i4")
    return data.reshape(-1, size).astype(np.int64)


def distinct_points(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Each distinct scaled vector once, as bytes, in a stored table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled(usable_vectors(batch.column(0), dimensions)[1], SCALE, MOST).astype("<i4")
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in points], pa.binary())], names=["point"])

    return stored(vectors.select("embedding").mapInArrow(run, "point binary").distinct())


def _column_sums(rows: DataFrame, partial: Callable[[pa.Array], np.ndarray], width: int, kind: T.DataType) -> list:
    """Sums over all tasks of the ``width`` numbers that ``partial`` returns for a batch."""
    names = [f"s{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64 if kind == T.LongType() else np.float64)
        for batch in batches:
            total += partial(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in total], names=names)

    schema = T.StructType([T.StructField(c, kind) for c in names])
    return list(rows.mapInArrow(run, schema).agg(*(F.sum(c) for c in names)).first())


def triangular_factor(points: DataFrame, mean: np.ndarray) -> np.ndarray:
    """A small matrix R with R'R = X'X, for the rows X of ``points`` less their mean."""
    size = len(mean)
    names = [f"r{i}" for i in range(size)]
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in names])

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for block in blocks:
            for i in range(0, len(block), BLOCK_ROWS):
                factor = np.linalg.qr(np.vstack([factor, block[i : i + BLOCK_ROWS]]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in factor.T], names=names)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(_points(b.column(0), size) - mean for b in batches)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.column_stack([c.to_numpy() for c in b.columns]) for b in batches)

    rows = points.mapInArrow(first, schema).repartition(REDUCERS).mapInArrow(again, schema).toArrow()
    factor = np.linalg.qr(np.column_stack([c.to_numpy() for c in rows.columns]), mode="r")
    return np.vstack([factor, np.zeros((size - len(factor), size))])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, dimensions: int = DIMENSIONS) -> Whitening | None:
    """Model of the usable vectors, or None if there are none.

    It has fewer components than asked for where the vectors vary in fewer directions,
    and none where all are equal.
    """
    points = distinct_points(vectors, dimensions)

    def count_and_sum(column: pa.Array) -> np.ndarray:
        own = _points(column, dimensions)
        return np.append(len(own), own.sum(axis=0))

    number, *sums = _column_sums(points, count_and_sum, dimensions + 1, T.LongType())
    if not number:
        return None
    factor = triangular_factor(points, np.array(sums) / number)
    squares, directions = right_singular_vectors(factor, components)
    explained = (squares / (factor**2).sum()).tolist() if len(squares) else []
    model = Whitening(number, np.array(sums), directions / np.sqrt(squares / number)[:, None], explained, 0.0)
    k = len(squares)

    def products(column: pa.Array) -> np.ndarray:
        own = model.apply(_points(column, dimensions))
        return np.append(own.sum(axis=0), own.T @ own)

    if not k:
        return model
    found = np.array(_column_sums(points, products, k + k * k, T.DoubleType())) / number
    covariance = found[k:].reshape(k, k) - np.outer(found[:k], found[:k])
    return Whitening(number, model.sums, model.directions, explained, float(np.abs(covariance - np.eye(k)).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, whitened (one entry for each component) and deviation of each usable vector.

    ``deviation`` is the squared distance from the mean times the squared number of fitted
    vectors, a whole number; it is null beyond 64 bits.  Null vectors, those of another
    length and those with null or non-finite entries are left out.  Equal vectors and
    repeated ids each keep their row.
    """
    schema = T.StructType(
        [
            vectors.schema["vec_id"],
            T.StructField("whitened", T.ArrayType(T.DoubleType())),
            T.StructField("deviation", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = usable_vectors(batch.column(1), len(model.sums))
            points = scaled(matrix, SCALE, MOST)
            gaps = model.number * points - model.sums
            fits = ((model.number * points.astype(float) - model.sums) ** 2).sum(axis=1) < 2.0**62
            columns = [
                batch.column(0).take(pa.array(places)),
                pa.array(list(model.apply(points)), pa.list_(pa.float64())),
                pa.array((gaps * gaps).sum(axis=1), mask=~fits),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.select("vec_id", "embedding").mapInArrow(run, schema)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of each usable vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors)
    if model is None:
        vectors, model = vectors.limit(0), Whitening(1, np.zeros(DIMENSIONS, np.int64), np.zeros((0, DIMENSIONS)), [], 0.0)
    shares = F.array(*(F.lit(x) for x in model.explained)).cast("array<double>")
    return (
        whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(model.number).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
