"""Near-duplicate documents by a chosen-path join on word shingles.

Documents are sets of five-word shingles.  A run splits all sets by one sampled
token, the shingle that comes first under a random order; two sets share it as
often as they are similar.  Buckets that are still large are split again by the
next sampled token of the path.  Small buckets, and what is left after the last
split, are compared pair by pair.  Runs with new orders repeat until a pair at the
threshold has met with the target recall.

Documents with equal sets are one class throughout, so copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.llm.components import components
from tagstream.llm.rows import numbered
from tagstream.llm.words import mix, slices, split_words
from tagstream.sources.tables import read_table
from tagstream.workspace import ensure_checkpoint_dir


@dataclass(frozen=True)
class JoinSettings:
    """Parameters of the join; the number of runs follows from the recall."""

    shingle: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    depth: int = 3
    small: int = 64  # buckets of at most so many sets are not split further
    block: int = 256  # sets that one comparison holds on each side

    @property
    def runs(self) -> int:
        return math.ceil(math.log(1 - self.recall) / math.log(1 - self.threshold**self.depth))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and where each text's begin.

    A text with fewer words than a shingle has one shingle: all its words.
    """
    words = split_words(texts)
    at, hashes = words.runs(size)
    text = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    short = np.flatnonzero(words.counts < size)
    if len(short):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + _place(words)), dtype=np.uint64)])
        whole = mix(sums[words.first[short + 1]] - sums[words.first[short]])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[fresh], hashes[fresh]
    return hashes, np.searchsorted(text, np.arange(len(words.counts) + 1))


def _place(words) -> np.ndarray:
    return (np.arange(len(words.starts)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64)


def _signed(a: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(a).view(np.int64)


def _describe(settings: JoinSettings):
    """For each document: identity of its set and the keys of its path in every run."""
    orders = np.random.default_rng(11).integers(1, 2**62, settings.runs * settings.depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            tokens, first = _shingles(batch.column("_text"), settings.shingle)
            begin = first[:-1]
            same = [np.add.reduceat(mix(tokens ^ np.uint64(s)), begin) for s in (1, 2)]
            keys = np.empty((batch.num_rows, settings.runs * settings.depth), np.uint64)
            for i, order in enumerate(orders):
                # An odd factor permutes the 64-bit values; the high half decides the order.
                least = np.minimum.reduceat((tokens * order) ^ (tokens >> np.uint64(29)), begin)
                path = keys[:, i - 1] if i % settings.depth else np.uint64(i)
                keys[:, i] = mix(least + mix(path + np.uint64(i + 1) * np.ones(1, np.uint64)))
            flat = pa.array(_signed(keys.ravel()))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), *(pa.array(_signed(s)) for s in same), pa.ListArray.from_arrays(offsets, flat)],
                names=["_row", "_set1", "_set2", "_keys"],
            )

    return run


def _sets(settings: JoinSettings):
    """For each document: its distinct shingles as packed 32-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            tokens, first = _shingles(batch.column("_text"), settings.shingle)
            packed = (tokens >> np.uint64(32)).astype("<u4").tobytes()
            sets = pa.array([packed[4 * a : 4 * b] for a, b in zip(first, first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("_row"), sets], names=["_row", "_shingles"])

    return run


def _linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the Jaccard similarity of each left and right set reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    holds = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(left), len(right)), np.float32)
    shared = np.bincount(column, minlength=len(tokens)) > 1  # tokens of one set alone add nothing
    renumber = np.cumsum(shared) - 1
    use = shared[column]
    holds, column, width = holds[use], renumber[column[use]], int(shared.sum())
    for start in range(0, width, 8192):
        part = (column >= start) & (column < start + 8192)
        table = np.zeros((len(sets), min(8192, width - start)), np.float32)
        table[holds[part], column[part] - start] = 1
        common += table[left] @ table[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    return common >= threshold * union - 1e-6


def _compare(settings: JoinSettings):
    """Compare the sets of each bucket, or of two blocks of it, and sum up their links.

    A pair that meets in several runs counts in the first one only.
    """
    names = ["_class", "_links", "_root"]

    def one(rows: dict[str, list]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, size = np.array(rows["_class"]), np.array(rows["_size"])
        buckets = np.array(rows["_buckets"])
        block, low, high = np.array(rows["_block"]), rows["_low"][0], rows["_high"][0]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        sets = [np.frombuffer(s, "<u4") for s in rows["_shingles"]]
        if not len(left) or not len(right):
            return ids[:0], size[:0], ids[:0]
        linked = _linked(sets, left, right, settings.threshold)
        linked &= ids[left][:, None] != ids[right][None, :]
        new = linked.copy()
        for r in range(rows["_run"][0]):
            new &= buckets[left, r][:, None] != buckets[right, r][None, :]
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        np.add.at(links, left, new @ size[right])
        if low != high:
            np.add.at(links, right, new.T @ size[left])
        while True:  # the smallest member that links lead to
            far = np.iinfo(np.int64).max
            after = root.copy()
            np.minimum.at(after, left, np.where(linked, root[right][None, :], far).min(axis=1))
            np.minimum.at(after, right, np.where(linked, root[left][:, None], far).min(axis=0))
            if (after == root).all():
                break
            root = after
        use = linked.any(axis=1), linked.any(axis=0)
        keep = np.union1d(left[use[0]], right[use[1]])
        return ids[keep], links[keep], root[keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, out = None, None, []
        for batch in batches:
            columns = batch.to_pydict()
            keys = list(zip(columns["_bucket"], columns["_low"], columns["_high"]))
            start = 0
            for end in [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]:
                if start == end:
                    continue
                if keys[start] != group:
                    if rows is not None and len(rows["_class"]) > 1:
                        out.append(one(rows))
                    group, rows = keys[start], {k: [] for k in columns}
                for k, v in columns.items():
                    rows[k].extend(v[start:end])
                start = end
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=names)
                out = []
        if rows is not None and len(rows["_class"]) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in one(rows)], names=names)

    return run


def _route(classes: DataFrame, settings: JoinSettings) -> DataFrame:
    """The bucket of each class in each run, for buckets with two classes at least."""
    step = classes.select(
        "_class",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(settings.runs - 1)), lambda r: F.slice("_keys", r * settings.depth + 1, settings.depth))).alias("_run", "_path"),
    )
    settled = None
    for level in range(settings.depth):
        keyed = step.withColumn("_bucket", F.col("_path")[level])
        counts = keyed.groupBy("_bucket").agg(F.count("*").alias("_members")).where("_members > 1").checkpoint()
        keyed = keyed.join(counts, "_bucket").checkpoint()
        last = level == settings.depth - 1
        done = keyed if last else keyed.where(F.col("_members") <= settings.small)
        done = done.select("_class", "_run", "_bucket", "_members")
        settled = done if settled is None else settled.unionByName(done)
        step = keyed.where(F.col("_members") > settings.small).select("_class", "_run", "_path")
    return settled


def near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links, kept, _row.

    n_links counts the other rows with a similarity of at least the threshold,
    copies included.  class_id is one document id of the group that links connect,
    and ``kept`` marks one row of each group.  Null texts count as empty; all empty
    texts are copies of each other.  Rows with a null or repeated id are documents
    of their own.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = numbered(docs, F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    described = rows.select("_row", "_text").mapInArrow(_describe(settings), "_row bigint, _set1 bigint, _set2 bigint, _keys array<bigint>").checkpoint()
    classes = described.groupBy("_set1", "_set2").agg(
        F.min("_row").alias("_class"), F.count("*").alias("_size"), F.any_value("_keys").alias("_keys")
    ).checkpoint()

    routed = _route(classes, settings)
    candidates = routed.groupBy("_class").agg(F.collect_list(F.struct("_run", "_bucket", "_members")).alias("_in"))  # one entry for each run at most
    sets = rows.select("_row", "_text").mapInArrow(_sets(settings), "_row bigint, _shingles binary")
    found = candidates.join(classes.select("_class", "_size"), "_class").join(sets, F.col("_class") == F.col("_row"))
    by_run = F.map_from_arrays(F.col("_in._run"), F.col("_in._bucket"))
    # Without a bucket in a run, a class gets its own number, which no other class has.
    all_buckets = F.transform(F.sequence(F.lit(0), F.lit(settings.runs - 1)), lambda r: F.coalesce(F.try_element_at(by_run, r.cast("int")), F.col("_class")))
    blocks = F.ceil(F.col("_m._members") / settings.block).cast("int")
    placed = (
        found.select("_class", "_size", "_shingles", all_buckets.alias("_buckets"), F.explode("_in").alias("_m"))
        .withColumn("_block", F.pmod(F.xxhash64("_class"), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.col("_m._bucket").alias("_bucket"), F.col("_m._run").alias("_run"), "_class", "_size", "_shingles", "_buckets", "_block",
            F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"),
        )
    )
    links = (
        placed.repartition("_bucket", "_low", "_high")
        .sortWithinPartitions("_bucket", "_low", "_high")
        .mapInArrow(_compare(settings), "_class bigint, _links bigint, _root bigint")
        .checkpoint()
    )
    roots = components(links.select(F.col("_class").alias("a"), F.col("_root").alias("b")))
    summed = links.groupBy("_class").agg(F.sum("_links").alias("_links"))
    classes = (
        classes.drop("_keys")
        .join(summed, "_class", "left")
        .join(roots, F.col("_class") == F.col("node"), "left")
        .select("_set1", "_set2", (F.coalesce("_links", F.lit(0)) + F.col("_size") - 1).alias("n_links"), F.coalesce("root", "_class").alias("_root"))
        .checkpoint()
    )
    members = described.drop("_keys").join(classes, ["_set1", "_set2"]).join(rows.select("_row", "_id"), "_row")
    named = members.where(F.col("_row") == F.col("_root")).select("_root", F.col("_id").alias("class_id")).checkpoint()
    return members.join(named, "_root").select(
        F.col("_id").alias("doc_id"), "class_id", "n_links", (F.col("_row") == F.col("_root")).alias("kept"), "_row"
    )


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups among ``documents``, one row per document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("_row")
