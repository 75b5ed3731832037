"""Comparing two archives, on made-up records."""

import pytest
from pyspark.sql import functions as F

from tagstream.operators import archive_diff
from tagstream.operators.archive_diff import record_differences
from tagstream.sources.feed import ENVELOPE_SCHEMA


def archive(spark, rows):
    data = [(k, v, t, 0, o, None, 0) for t, o, k, v in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))


@pytest.mark.parametrize("leaf, parts", [(64, 64), (2, 3)])
def test_every_kind_of_difference(spark, tmp_path, monkeypatch, leaf, parts):
    monkeypatch.setattr(archive_diff, "LEAF", leaf)
    monkeypatch.setattr(archive_diff, "PARTS", parts)
    same = [("t", o, None, b"x") for o in range(100)]
    ours = archive(spark, same + [("t", 200, b"a", None), ("t", 201, b"", b"v"), ("u", 5, None, None), ("u", 6, None, b"v")])
    theirs = archive(spark, same + same[:3] + [("t", 200, None, b"a"), ("t", 201, None, b"v"), ("u", 6, None, b"v"), ("w", 5, None, None)])
    got = {tuple(r) for r in record_differences(ours, theirs, str(tmp_path / "a")).collect()}
    assert got == {("t", 0, 200, "changed"), ("t", 0, 201, "changed"), ("u", 0, 5, "missing"), ("w", 0, 5, "extra")}
    turned = {tuple(r) for r in record_differences(theirs, ours, str(tmp_path / "b")).collect()}
    assert turned == {("t", 0, 200, "changed"), ("t", 0, 201, "changed"), ("u", 0, 5, "extra"), ("w", 0, 5, "missing")}
    assert record_differences(ours, ours, str(tmp_path / "c")).collect() == []
    ranges = spark.read.parquet(str(tmp_path / "a" / "level0"))
    assert ranges.count() < 6
