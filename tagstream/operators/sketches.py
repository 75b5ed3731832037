"""Bounded-memory summaries of a token stream.

Heavy hitters use a Count-Min sketch held as a table of depth x width cells,
updated each trigger from that trigger's token counts.  Estimates never fall
below the true count and exceed it by more than eps * N only with tiny
probability (N = total occurrences so far).  Besides the sketch the state holds
the current candidates, the tokens whose estimate reaches the support; a token
only ever rises in a trigger that contains it, so checking the trigger's own
tokens and the previous candidates finds every heavy hitter.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def sketch_shape(eps: float, depth: int = 8) -> tuple[int, int]:
    """Depth and width for additive error eps * N, with twice the textbook width."""
    return depth, int(math.ceil(2 * math.e / eps))


def sketch_cells(token_counts: DataFrame, depth: int, width: int) -> DataFrame:
    """Per (d, c) cell the summed counts of the tokens hashing there: d, c, n."""
    rows = token_counts.select(F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("d"), "token", "n")
    return (
        rows.select("d", F.pmod(F.xxhash64("d", "token"), F.lit(width)).alias("c"), "n")
        .groupBy("d", "c")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def estimate(tokens: DataFrame, cells: DataFrame, depth: int, width: int) -> DataFrame:
    """Count-Min estimate (least cell over the rows) per token: token, n.

    The cell table has at most depth x width rows whatever the data size, so
    it is broadcast.
    """
    probes = tokens.select("token", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("d")).select(
        "token", "d", F.pmod(F.xxhash64("d", "token"), F.lit(width)).alias("c")
    )
    hit = probes.join(F.broadcast(cells), ["d", "c"], "left")
    return hit.groupBy("token").agg(F.min(F.coalesce("n", F.lit(0))).cast("bigint").alias("n"))


class HeavyHitterSink:
    """foreachBatch sink keeping sketch, total and candidates per batch folder."""

    def __init__(self, path: str, support: float, eps: float, depth: int = 8):
        self.path = path
        self.support = support
        self.depth, self.width = sketch_shape(eps, depth)

    def _read(self, spark, part: str, batch_id: int, schema: str) -> DataFrame:
        try:
            return spark.read.parquet(f"{self.path}/{part}/batch_id={batch_id}")
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def _previous(self, spark, batch_id: int) -> int | None:
        try:
            ids = spark.read.parquet(f"{self.path}/total").where(F.col("batch_id") < batch_id)
        except AnalysisException:
            return None
        row = ids.agg(F.max("batch_id").alias("m")).first()
        return None if row["m"] is None else int(row["m"])

    def __call__(self, token_counts: DataFrame, batch_id: int) -> None:
        spark = token_counts.sparkSession
        token_counts = token_counts.persist()
        prev = self._previous(spark, batch_id)
        cells = sketch_cells(token_counts, self.depth, self.width)
        total = token_counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))
        candidates = token_counts.select("token")
        if prev is not None:
            cells = cells.unionByName(self._read(spark, "cells", prev, "d int, c bigint, n bigint"))
            cells = cells.groupBy("d", "c").agg(F.sum("n").cast("bigint").alias("n"))
            total = total.unionByName(self._read(spark, "total", prev, "total bigint")).agg(
                F.sum("total").cast("bigint").alias("total")
            )
            candidates = candidates.unionByName(
                self._read(spark, "candidates", prev, "token string, n bigint").select("token")
            )
        cells.write.mode("overwrite").parquet(f"{self.path}/cells/batch_id={batch_id}")
        total.write.mode("overwrite").parquet(f"{self.path}/total/batch_id={batch_id}")
        n_total = spark.read.parquet(f"{self.path}/total/batch_id={batch_id}").first()["total"]
        stored = spark.read.parquet(f"{self.path}/cells/batch_id={batch_id}")
        est = estimate(candidates.distinct(), stored, self.depth, self.width)
        kept = est.where(F.col("n") >= F.lit(self.support * n_total))
        kept.write.mode("overwrite").parquet(f"{self.path}/candidates/batch_id={batch_id}")
        token_counts.unpersist()

    def result(self, spark) -> DataFrame:
        last = self._previous(spark, 1 << 62)
        if last is None:
            return spark.createDataFrame([], "token string, n bigint")
        return spark.read.parquet(f"{self.path}/candidates/batch_id={last}")
