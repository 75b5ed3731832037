"""A stored ledger of the records that a stream has taken in.

Streaming state that remembers every record grows for ever.  The ledger holds ranges of
offsets instead, so it grows with the gaps in a topic only, and copies are recognised
however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators.offsets import RANGE_SCHEMA, merge_ranges, offset_ranges, unseen_records
from tagstream.streaming.runner import SnapshotSink, latest_batch


class OffsetLedger:
    """Versions of the ranges table under ``path``, one for each micro-batch."""

    def __init__(self, path: str):
        self.path = path
        self.sink = SnapshotSink(path)

    def ranges(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The ranges after the newest batch, or after the newest one ``before`` a batch."""
        newest = latest_batch(spark, self.path, before)
        if newest is None:
            return spark.createDataFrame([], RANGE_SCHEMA)
        return spark.read.schema(RANGE_SCHEMA).parquet(f"{self.path}/batch_id={newest}")

    def once_each(self, sink: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
        """A sink that hands each record to ``sink`` once and enters it here afterwards.

        A batch that is repeated after a failure is compared with the ledger as it was
        before the batch, so ``sink`` gets the same records again and can overwrite.
        """

        def take(batch: DataFrame, batch_id: int) -> None:
            known = self.ranges(batch.sparkSession, before=batch_id)
            # The batch's own ranges are few.  Kept for both uses, they save a read of the batch.
            own = offset_ranges(batch).persist()
            try:
                if sink:
                    sink(unseen_records(batch, known, own), batch_id)
                self.sink(merge_ranges(known.unionByName(own)), batch_id)
            finally:
                own.unpersist()

        return take
