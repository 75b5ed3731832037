"""Run streaming queries with checkpointed state and idempotent table sinks.

Every sink writes one folder per micro-batch, ``batch_id=<n>``, overwriting it
when Spark replays that batch after a failure, so a result is written exactly
once however often a batch runs.  The sinks differ in what a batch writes:

* ``ChangelogSink``   the rows whose value changed (update mode); the table's
                      current value of a key is its row in the newest batch.
* ``SnapshotSink``    the whole result after the batch (complete mode),
                      optionally transformed, e.g. merged with seed counts.
* ``LeaderboardSink`` the top k after the batch, merged from the previous top
                      k and the changed rows only.
* ``PerTriggerSink``  a per-batch aggregate of exactly the records that batch
                      received, stamped with its batch id.

``run_stream`` starts a query with its own checkpoint folder; with
``until_caught_up`` it processes everything available and stops, and a later
call with the same folder resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tagstream.operators.counts import count_order
from tagstream.sources.feed import beat

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _batch_ids(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select("batch_id").distinct()
    except AnalysisException:
        return None


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Newest batch id written under ``path`` (optionally below ``before``)."""
    ids = _batch_ids(spark, path)
    if ids is None:
        return None
    if before is not None:
        ids = ids.where(F.col("batch_id") < before)
    row = ids.agg(F.max("batch_id").alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class _BatchTableSink:
    """Common part: one overwritten folder per batch, optional preview.

    Sinks whose older folders are no longer read delete those they wrote
    themselves in this run, but for the newest ``kept``.
    """

    kept: int | None = None

    def __init__(self, path: str, preview: int = 0):
        self.path = path
        self.preview = preview
        self.last_batch: int | None = None
        self.written: list[str] = []

    def _retire(self, spark: SparkSession, keep: int) -> None:
        while len(self.written) > keep:
            _delete(spark, self.written.pop(0))

    def _write(self, df: DataFrame, batch_id: int) -> None:
        target = _batch_path(self.path, batch_id)
        df.write.mode("overwrite").parquet(target)
        self.last_batch = batch_id
        if target not in self.written:
            self.written.append(target)
        if self.kept:
            self._retire(df.sparkSession, self.kept)
        if self.preview:
            rows = df.sparkSession.read.parquet(target).limit(self.preview).collect()
            print(f"--- {datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S} UTC, batch {batch_id}")
            print(*(r.asDict() for r in rows), sep="\n", flush=True)

    def _newest(self, spark: SparkSession) -> int | None:
        if self.last_batch is None:
            self.last_batch = latest_batch(spark, self.path)
        return self.last_batch

    def latest(self, spark: SparkSession) -> DataFrame | None:
        newest = self._newest(spark)
        if newest is None:
            return None
        return spark.read.parquet(_batch_path(self.path, newest))


class ChangelogSink(_BatchTableSink):
    """Upsert table: each batch holds the changed rows; newest row per key wins.

    Every ``compact_every`` batches the current table is also written as a
    compacted copy (``<path>_compacted/upto=<n>``), and reads start from the
    newest copy plus the batches after it, so reading the table does not
    replay the whole history of a long-running stream.
    """

    def __init__(self, path: str, keys: Sequence[str], preview: int = 0, compact_every: int = 50):
        super().__init__(path, preview)
        self.keys = list(keys)
        self.compact_every = compact_every
        self.copies: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            compacted = self._compute_current(batch.sparkSession, upto=batch_id)
            target = f"{self.path}_compacted/upto={batch_id}"
            compacted.write.mode("overwrite").parquet(target)
            # A reader may still be on the copy before this one and the batches since.
            self._retire(batch.sparkSession, self.compact_every)
            self.copies.append(target)
            while len(self.copies) > 2:
                _delete(batch.sparkSession, self.copies.pop(0))

    def _compacted_upto(self, spark: SparkSession, upto: int | None) -> int | None:
        try:
            marks = spark.read.parquet(f"{self.path}_compacted").select("upto").distinct()
        except AnalysisException:
            return None
        if upto is not None:
            marks = marks.where(F.col("upto") < upto)
        row = marks.agg(F.max("upto").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def _compute_current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        rows = spark.read.parquet(self.path)
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        base = self._compacted_upto(spark, upto)
        if base is not None:
            rows = rows.where(F.col("batch_id") > base).unionByName(
                spark.read.parquet(f"{self.path}_compacted/upto={base}")
                .select(*self.keys, *values)
                .withColumn("batch_id", F.lit(base))
            )
        newest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        )
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as of the newest batch: one row per key."""
        return self._compute_current(spark)


class SnapshotSink(_BatchTableSink):
    """Each batch holds the whole result, optionally transformed first."""

    kept = 10

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None, preview: int = 0):
        super().__init__(path, preview)
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        self._write(out, batch_id)


class PerTriggerSink(_BatchTableSink):
    """Rows made from exactly the records of each batch, stamped with its id."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None, preview: int = 0):
        super().__init__(path, preview)
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(self.transform(batch) if self.transform else batch, batch_id)

    def all_batches(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


class LeaderboardSink(_BatchTableSink):
    """Running top k, kept exact from changed totals alone.

    Totals only grow and ties break by key, so a key that did not change and
    was not in the previous top k cannot enter it.  The new top k is therefore
    taken from the previous board plus the changed rows.  A key may appear in
    both; the first 2k rows of that union still hold k distinct keys, so the
    ranking needs only a per-task top 2k and a merge of a few rows, never a
    shuffle or broadcast of the changed rows.
    """

    kept = 10

    def __init__(
        self,
        path: str,
        k: int,
        count_col: str = "n",
        key: str = "token",
        threshold: int | None = None,
        preview: int = 0,
    ):
        super().__init__(path, preview)
        self.k = k
        self.count_col = count_col
        self.key = key
        self.threshold = threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch
        if self.threshold is not None:
            changed = changed.where(F.col(self.count_col) >= self.threshold)
        candidates = changed.withColumn("_fresh", F.lit(1))
        # The board this sink wrote last is the previous one; the folder is
        # only listed after a restart or when a batch is replayed.
        if self.last_batch is not None and self.last_batch < batch_id:
            prev_id = self.last_batch
        else:
            prev_id = latest_batch(spark, self.path, before=batch_id)
        if prev_id is not None:
            prev = spark.read.parquet(_batch_path(self.path, prev_id)).drop("rank")
            candidates = (
                candidates.select(*prev.columns, "_fresh")
                .unionByName(prev.withColumn("_fresh", F.lit(0)))
            )
        order = count_order(self.count_col, self.key) + [F.col("_fresh").desc()]
        head = candidates.orderBy(*order).limit(2 * self.k)
        newest = head.withColumn(
            "_v", F.row_number().over(Window.partitionBy(self.key).orderBy(F.col("_fresh").desc()))
        ).where(F.col("_v") == 1)
        board = (
            newest.select(
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                *[c for c in candidates.columns if c != "_fresh"],
            )
            .where(F.col("rank") <= self.k)
        )
        self._write(board, batch_id)


def _start(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose state lives on disk, in ``state_partitions`` partitions.

    A streaming query copies the session's settings when it starts, so they are
    changed only around the start and the caller's session keeps its own values.
    A checkpoint records those of its first start; restarts keep them.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def run_stream(
    df: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    until_caught_up: bool = True,
    every: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` into ``sink`` with its own checkpoint folder.

    With ``until_caught_up`` the query processes all input available now and
    stops (``availableNow``); otherwise it fires every ``every`` (for example
    ``"10 seconds"``) until stopped.  State is spread over ``state_partitions``
    partitions, by default the session's ``spark.sql.shuffle.partitions``.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    query = _start(writer, df.sparkSession, state_partitions)
    if until_caught_up:
        query.awaitTermination()
    return query


def run_to_end(df: DataFrame, run: str, after: timedelta) -> None:
    """Append ``df`` to the table ``results`` under ``run``, and let all its waiting times end.

    ``df`` takes in the heartbeats under ``clock`` in that folder.  Once everything is
    read they move its clock ``after`` past the newest record.
    """
    spark, clock = df.sparkSession, f"{run}/clock"
    query = run_append(df, f"{run}/checkpoint", f"{run}/results")
    newest = [p["eventTime"]["max"] for p in query.recentProgress if "max" in p["eventTime"]]
    if newest:
        for _ in range(2):  # the first sets the watermark, by which the next batch goes
            beat(spark, clock, datetime.fromisoformat(max(newest)) + after)
        run_append(df, f"{run}/checkpoint", f"{run}/results")


def run_append(
    df: DataFrame,
    checkpoint: str,
    path: str,
    until_caught_up: bool = True,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append ``df`` to a Parquet table with the exactly-once file sink."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    query = _start(writer, df.sparkSession, state_partitions)
    if until_caught_up:
        query.awaitTermination()
    return query
