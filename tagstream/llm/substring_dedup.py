"""Remove passages that repeat: every run of 20 words that also starts earlier.

Windows are partitioned by minimiser, the word triple in a window that comes first
under a fixed random order.  Neighbouring windows mostly share theirs, so they travel
as one packed string to its bucket instead of one by one.  All equal windows meet in
one bucket, where sorting finds the earliest of each.

Two things keep buckets even.  Triples that are frequent in the corpus come last in
the order, so a window at the edge of a common passage goes by its own words.  And
each slice of the input first sorts its own windows and sends every one only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.words import SPACES, Words, mix, slices, split_words
from tagstream.sources.tables import read_table
from tagstream.workspace import ensure_checkpoint_dir

GRAM = 3
_HEAVY = np.uint64(1 << 63)


@dataclass(frozen=True)
class RepeatSettings:
    window: int = 20
    heavy_share: int = 4000  # a triple is frequent if it is one in so many words
    bucket_bytes: int = 8_000_000


def _heavy_grams(docs: DataFrame, share: int) -> tuple[int, np.ndarray]:
    """Number of words, and the frequent triples, of which there are at most ``share``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            words = split_words(batch.column("_text"))
            grams, counts = np.unique(words.runs(GRAM)[1], return_counts=True)
            # A triple above the share over all slices is above it in one of them at least.
            often = counts >= max(2, len(words.starts) // share)
            keys = pa.array([None, *grams[often].view(np.int64).tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, pa.array([len(words.starts), *counts[often].tolist()], pa.int64())], names=["gram", "n"])

    counted = docs.select("_text").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    total = counted.where("gram is null").agg(F.sum("n")).first()[0] or 0
    rows = counted.where(F.col("gram").isNotNull() & (F.col("n") >= max(2, total // share))).select("gram").collect() if total >= share else []
    return total, np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def _repeats(hashes: np.ndarray, at: np.ndarray, words: Words, order: tuple[np.ndarray, ...], size: int) -> np.ndarray:
    """Whether an equal window comes earlier in ``order`` (most important key last)."""
    by = np.lexsort((*order, hashes))
    same = np.zeros(len(by), bool)
    same[1:] = hashes[by[1:]] == hashes[by[:-1]]
    again = np.flatnonzero(same)
    for i in range(0, len(again), 100_000):  # equal hashes are compared word by word
        part = again[i : i + 100_000]
        places = at[by[part]][:, None] + np.arange(size), at[by[part - 1]][:, None] + np.arange(size)
        same[part] = (words.hashes[places[0]] == words.hashes[places[1]]).all(axis=1)
    out = np.zeros(len(by), bool)
    out[by] = same
    return out


def _minimisers(words: Words, at: np.ndarray, size: int, heavy: np.ndarray) -> np.ndarray:
    grams = np.full(len(words.starts), np.iinfo(np.uint64).max, np.uint64)
    own, hashes = words.runs(GRAM)
    rank = mix(hashes + np.uint64(77)) >> np.uint64(1)
    if len(heavy):
        rank[heavy[np.minimum(np.searchsorted(heavy, hashes), len(heavy) - 1)] == hashes] |= _HEAVY
    grams[own] = rank
    width, reach = size - GRAM + 1, 1
    while 2 * reach <= width:  # minimum over twice as many places each time
        grams[:-reach] = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    return np.minimum(grams[at], grams[at + width - reach])


def _runs(row: np.ndarray, start: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of runs of neighbouring windows of one row with equal ``same``."""
    cut = np.ones(len(row), bool)
    cut[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    for s in same:
        cut[1:] |= s[1:] != s[:-1]
    first = np.flatnonzero(cut)
    return first, np.append(first, len(row))[1:] - 1


def _pack(*arrays: np.ndarray, text: bytes = b"") -> bytes:
    n = np.array([len(arrays[0])], "<i8").tobytes()
    raw = b"".join([n, *(a.astype("<i8").tobytes() for a in arrays), text])
    return np.array([len(raw)], "<i8").tobytes() + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(blob: bytes, columns: int) -> tuple[list[np.ndarray], bytes]:
    raw = pa.decompress(blob[8:], int(np.frombuffer(blob[:8], "<i8")[0]), codec="zstd", asbytes=True)
    n = int(np.frombuffer(raw[:8], "<i8")[0])
    return [np.frombuffer(raw, "<i8", n, 8 + 8 * n * i) for i in range(columns)], raw[8 + 8 * n * columns :]


def _send(settings: RepeatSettings, heavy, buckets: int):
    """Slices of documents to packed strings by bucket; repeats within a slice are settled here."""
    size = settings.window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            words = split_words(batch.column("_text"))
            at, hashes = words.runs(size)
            if not len(at):
                continue
            text = np.searchsorted(words.first, at, side="right") - 1
            row, order = (batch.column(c).to_numpy()[text] for c in ("_row", "_order"))
            start = at - words.first[text]
            again = _repeats(hashes, at, words, (start, row, order), size)
            first, last = _runs(row[again], start[again])
            out = [(0, 1, _pack(row[again][first], start[again][first], start[again][last]))] if len(first) else []
            at, row, order, start = (c[~again] for c in (at, row, order, start))
            least = _minimisers(words, at, size, heavy.value)
            first, last = _runs(row, start, least)
            bucket = (mix(least[first]) % np.uint64(buckets)).astype(np.int64)
            data = words.data.tobytes()
            begin, end = words.starts[at[first]], words.ends[at[last] + size - 1]
            by = np.argsort(bucket, kind="stable")
            for own in np.split(by, np.flatnonzero(np.diff(bucket[by])) + 1):
                packed = b"".join([data[a:b] for a, b in zip(begin[own].tolist(), end[own].tolist())])
                chosen = first[own]
                columns = order[chosen], row[chosen], start[chosen], (end - begin)[own]
                out.append((int(bucket[own[0]]), 0, _pack(*columns, text=packed)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary()))], names=["_bucket", "_settled", "_packed"]
            )

    return run


def _settle(settings: RepeatSettings):
    """Sort the windows of each bucket and return the runs of repeated ones."""
    names = ["_row", "_from", "_to"]

    def one(blobs: list[bytes]) -> pa.RecordBatch:
        parts = [_unpack(b, 4) for b in blobs]
        order, row, start, length = (np.concatenate(c) for c in zip(*(p[0] for p in parts)))
        bounds = np.concatenate([[0], np.cumsum(length)])
        buffers = [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(b"".join(p[1] for p in parts))]
        words = split_words(pa.Array.from_buffers(pa.large_string(), len(length), buffers))
        at, hashes = words.runs(settings.window)
        string = np.searchsorted(words.first, at, side="right") - 1
        start = start[string] + at - words.first[string]
        row, order = row[string], order[string]
        again = _repeats(hashes, at, words, (start, row, order), settings.window)
        row, start = row[again], start[again]
        first, last = _runs(row, start)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (row[first], start[first], start[last])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, blobs = None, []
        for batch in batches:
            for bucket, settled, blob in zip(*(c.to_pylist() for c in batch.columns)):
                if settled:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _unpack(blob, 3)[0]], names=names)
                    continue
                if bucket != now and blobs:
                    yield one(blobs)
                    blobs = []
                now = bucket
                blobs.append(blob)
        if blobs:
            yield one(blobs)

    return run


def _numbered(docs: DataFrame) -> DataFrame:
    order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    return docs.select(F.monotonically_increasing_id().alias("_row"), order.alias("_order"), F.col("doc_id").alias("_id"), F.col("text").alias("_text"))


def repeated_windows(docs: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """Windows that also start earlier, as runs: _row, _from and _to (first and last start)."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = _numbered(docs)
    total, heavy = _heavy_grams(rows, settings.heavy_share)
    # About 20 bytes travel for each word.
    buckets = max(1, 20 * total // settings.bucket_bytes)
    sent = rows.select("_row", "_order", "_text").mapInArrow(
        _send(settings, spark.sparkContext.broadcast(heavy), buckets), "_bucket bigint, _settled int, _packed binary"
    )
    # Settled runs are dealt anywhere; they need no company.
    spread = F.when(F.col("_settled") == 1, F.xxhash64("_packed")).otherwise(F.col("_bucket"))
    return (
        sent.repartition(spread).sortWithinPartitions("_settled", "_bucket").mapInArrow(_settle(settings), "_row bigint, _from bigint, _to bigint")
    )


def remove_repeats(docs: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """Documents without the words of repeated windows: doc_id, kept_text, n_words, n_removed.

    Documents are in the order of their integer doc_id, null last, and rows of one id
    in the order they are stored.  Texts shorter than a window lose nothing.  A null
    text counts as empty.  The kept words are joined by single spaces.  An empty table
    gives an empty result, and other columns of ``docs`` are ignored.
    """
    found = repeated_windows(docs, settings).groupBy("_row").agg(F.collect_list(F.struct("_from", "_to")).alias("_runs"))
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("kept_text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = bytes.maketrans(SPACES, b" " * len(SPACES))
        for batch in slices(batches, "_text"):
            out = []
            for text, runs in zip(batch.column("_text").to_pylist(), batch.column("_runs").to_pylist()):
                words = [w for w in (text or "").encode().translate(spaces).split(b" ") if w]
                kept = words
                if runs:
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, [r["_from"] for r in runs], 1)
                    np.add.at(edge, [r["_to"] + settings.window for r in runs], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], names=schema.names)

    return _numbered(docs).select("_row", "_id", "_text").join(found, "_row", "left").select("_id", "_text", "_runs").mapInArrow(run, schema)


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Repeated passages removed from ``documents``, with a digest of the kept text."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
