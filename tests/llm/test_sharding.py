import zlib

import pytest
from pyspark.sql import functions as F

from tagstream.llm.sharding import document_shards, jump_hash, shard_rows, write_shards


def published(key: int, shards: int) -> int:
    """The published algorithm, step by step."""
    at, after = -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % 2**64
        after = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


@pytest.mark.parametrize("shards", [1, 2, 24, 1000])
def test_shards_are_those_of_the_published_algorithm(spark, shards):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), 256, *(i * 7919**4 % 2**63 - 2**62 for i in range(300))]
    rows = spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", jump_hash(F.col("k"), shards).alias("to"))
    for key, (shard, grown) in rows.collect():
        assert shard == published(key % 2**64, shards)
        assert grown == published(key % 2**64, shards + 1)
        assert grown in (shard, shards)
    with pytest.raises(ValueError):
        jump_hash(F.col("k"), 0)


def test_slots_are_gapless_and_rows_whole(spark):
    # One key holds a third of the rows, some keys are null, and columns have the names of results.
    rows = spark.range(3000).selectExpr(
        "case when id % 3 = 0 then 7 when id % 50 = 1 then null else id end as doc_id", "id as task", "'x' as slot", "id as row"
    )
    out = shard_rows(rows, "doc_id", 5).collect()
    assert sorted(r["task"] for r in out) == list(range(3000)) and all(r["row"] == r["task"] for r in out)
    for shard in range(5):
        own = [r["slot"] for r in out if r["shard"] == shard]
        assert sorted(own) == list(range(len(own)))
    assert all(len({r["shard"] for r in out if r["doc_id"] == k}) == 1 for k in (7, None))
    grown = {r["doc_id"]: r["grown_shard"] for r in out}
    assert grown == {r["doc_id"]: r["shard"] for r in shard_rows(rows, "doc_id", 6).collect() if r["doc_id"] in grown}
    assert 0 < sum(r["grown_shard"] == 5 for r in out if r["doc_id"] not in (7, None)) < 600
    assert shard_rows(rows.limit(0), "doc_id").collect() == []


def test_written_shards_hold_all_rows(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id as doc_id", "repeat('é', id % 9) as text")
    write_shards(rows, "doc_id", str(tmp_path / "shards"), 4, files=2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    where = {r["doc_id"]: r["shard"] for r in shard_rows(rows, "doc_id", 4).collect()}
    assert {r["doc_id"]: r["shard"] for r in back.collect()} == where


def test_sizes_and_checksums_count_bytes(spark, tmp_path):
    texts = [(1, "né"), (2, None), (3, ""), (4, "x" * 3_000_000), (4, "né")]
    spark.createDataFrame(texts, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in document_shards(spark, str(tmp_path)).collect())
    assert rows == sorted((i, 8 + len((t or "").encode()), zlib.crc32((t or "").encode())) for i, t in texts)
