"""Ranges of offsets, and the ledger by which streams drop copies."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tagstream.operators import offsets
from tagstream.plans import feeds
from tagstream.sources.feed import ENVELOPE_SCHEMA
from tagstream.streaming.ledger import OffsetLedger


def records(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, block string")


def test_ranges_and_unseen_records(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 10)
    old = records(spark, [("a", 0, i, "") for i in (3, 4, 4, 9, 10, 11, 35)] + [("b", 0, 5, "")])
    new = records(spark, [("a", 0, i, "new") for i in (4, 5, 5, 8, 12, 34, 36, 100)] + [("a", 1, 5, "new"), ("b", 0, 5, "new")])
    known = offsets.merge_ranges(offsets.offset_ranges(old))
    assert sorted(tuple(r) for r in known.collect()) == [("a", 0, 3, 4, 3), ("a", 0, 9, 11, 3), ("a", 0, 35, 35, 1), ("b", 0, 5, 5, 1)]
    fresh = offsets.unseen_records(new, known).collect()
    assert sorted(tuple(r) for r in fresh) == sorted([("a", 0, i, "new") for i in (5, 8, 12, 34, 36, 100)] + [("a", 1, 5, "new")])
    both = offsets.merge_ranges(known.unionByName(offsets.offset_ranges(new)))
    assert sorted(tuple(r) for r in both.where("topic = 'a' and partition = 0").collect()) == [
        ("a", 0, 3, 5, 6), ("a", 0, 8, 12, 5), ("a", 0, 34, 36, 3), ("a", 0, 100, 100, 1)
    ]


@pytest.mark.parametrize("files_at_once", [1, None])
def test_ledger_is_the_same_for_any_order_and_stops(spark, tmp_path, files_at_once):
    # Offsets 0-29 without 7 and 20 in two partitions, some copied, in random files and runs.
    rng = random.Random(3)
    rows = [(p, o) for p in (0, 1) for o in range(30) if o not in (7, 20)]
    rows += rng.sample(rows, 15)
    rng.shuffle(rows)
    folder, run, passed = str(tmp_path / "feed"), str(tmp_path / "run"), 0
    for part in (rows[:20], rows[20:33], rows[33:]):
        data = [(None, None, "t", p, o, None, 0) for p, o in part]
        df = spark.createDataFrame(data, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
        df.repartition(3).write.mode("append").parquet(folder)
        out = feeds.duplicate_free_ranges(spark, "", run, folder, files_at_once)
        seen = rows[: passed + len(part)]
        passed += len(part)
        assert sum(r["range_end"] - r["range_start"] + 1 for r in out.collect()) == len(set(seen))
        assert spark.read.parquet(f"{run}/records").count() == len(set(seen))
    got = [tuple(r) for r in out.orderBy("partition", "range_start").collect()]
    assert [r[:4] for r in got] == [("t", p, a, b) for p in (0, 1) for a, b in ((0, 6), (8, 19), (21, 29))]
    assert sum(r[4] for r in got) == 15
    assert len(os.listdir(f"{run}/seen")) <= 3 * 10


def test_ledger_reads_a_batch_once_for_records_and_once_for_ranges(spark, tmp_path):
    read, got = spark.sparkContext.accumulator(0), []

    def seen(row):
        read.add(1)
        return row

    take = OffsetLedger(str(tmp_path / "seen")).once_each(lambda batch, _: got.append(sorted(r["offset"] for r in batch.collect())))
    for batch_id, batch_offsets in enumerate(([0, 1, 1, 4], [1, 2, 4, 5, 5], [1, 2, 4, 5, 5])):
        rows = spark.sparkContext.parallelize([("t", 0, o, None) for o in batch_offsets], 2).map(seen)
        take(spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string"), min(batch_id, 1))
    assert got == [[0, 1, 4], [2, 5], [2, 5]]  # the last batch repeats the one before it, as after a failure
    assert read.value == 2 * (4 + 5 + 5)
