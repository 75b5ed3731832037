"""Clusters of vectors around moving centroids, in exact whole numbers.

Every round builds a vantage-point tree over the centroids and broadcasts it.  Tasks look
up the nearest centroid of each of their vectors and return one partial sum for each
cluster, so a round shuffles a few rows, however many vectors share a cluster.  Sums,
distances and ties are exact: the result depends neither on partitions nor on retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.vantage_tree import VantageTree
from tagstream.llm.vectors import scaled, usable_vectors
from tagstream.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
#: Vector entries become floor(SCALE * entry).
SCALE = 1024
#: Largest scaled entry; squared distances of 64 of them fit 64 bits.
MOST = 2**27
SEED = 3


def first_centroids(vectors: DataFrame, clusters: int, dimensions: int, seed: int) -> np.ndarray:
    """Scaled vectors with the smallest SHA-256 of "<seed>:<vec_id>", in that order.

    Of rows with one id, the smaller vector comes first.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    rows = vectors.where((F.size(vector) == dimensions) & finite).orderBy(order, vector).limit(clusters).collect()
    matrix = np.array([r["embedding"] for r in rows], np.float64).reshape(len(rows), dimensions)
    return scaled(matrix, SCALE, MOST)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed squared distance and summed entries of each cluster that has any."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, distance = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), size), np.int64)
        for batch in batches:
            points = scaled(usable_vectors(batch.column(0), size)[1], SCALE, MOST)
            cluster, squared = tree.value.nearest(points)
            order = np.argsort(cluster, kind="stable")
            own, first = np.unique(cluster[order], return_index=True)
            if len(own):
                number[own] += np.diff([*first, len(order)])
                distance[own] += np.add.reduceat(squared[order], first)
                sums[own] += np.add.reduceat(points[order], first)
        own = np.flatnonzero(number)
        columns = [own, number[own], distance[own], *sums[own].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["cluster", "number", "distance", *(f"x{i}" for i in range(size))]
    partial = vectors.select("embedding").mapInArrow(run, T.StructType([T.StructField(c, T.LongType()) for c in names]))
    rows = partial.groupBy("cluster").agg(*(F.sum(c) for c in names[1:])).collect()  # one for each cluster
    return {r[0]: (r[1], r[2], list(r[3:])) for r in rows}


def fit_centroids(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED
) -> np.ndarray:
    """Centroids after ``rounds`` rounds of assigning all vectors and averaging, rounded down.

    A cluster without vectors keeps its centroid.  Rounds end early once nothing moves,
    as all later ones would be the same.
    """
    centroids = first_centroids(vectors, clusters, dimensions, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for cluster, (number, _, sums) in _cluster_sums(vectors, centroids).items():
            moved[cluster] = [s // number for s in sums]
        if (moved == centroids).all():
            break
        centroids = moved
    return centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance (squared) of each usable vector, and figures of its cluster.

    These are cluster_inertia and inertia, the distances summed over the cluster and over
    all vectors, and centroid_sha256, a checksum of the centroid's entries.

    Null vectors, those of another length and those with null or non-finite entries are
    left out.  Equal vectors and repeated ids each keep their row; an empty table stays empty.
    """
    inertia = {c: distance for c, (_, distance, _) in _cluster_sums(vectors, centroids).items()} if len(centroids) else {}
    own_inertia = np.array([inertia.get(c, 0) for c in range(len(centroids))], np.int64)
    total = sum(inertia.values())
    checksums = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], pa.string())
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    fields = [
        vectors.schema["vec_id"],
        T.StructField("cluster", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("distance", "cluster_inertia", "inertia")),
        T.StructField("centroid_sha256", T.StringType()),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(centroids) else ():
            places, matrix = usable_vectors(batch.column(1), centroids.shape[1])
            cluster, squared = tree.value.nearest(scaled(matrix, SCALE, MOST))
            columns = [
                batch.column(0).take(pa.array(places)),
                pa.array(cluster.astype(np.int32)),
                pa.array(squared),
                pa.array(own_inertia[cluster]),
                pa.array(np.full(len(cluster), total, np.int64)),
                checksums.take(pa.array(cluster)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return vectors.select("vec_id", "embedding").mapInArrow(run, T.StructType(fields))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable vectors of ``embeddings`` in eight clusters."""
    vectors = read_table(spark, data_dir, "embeddings")
    return assign_clusters(vectors, fit_centroids(vectors))
