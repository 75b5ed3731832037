"""Pack documents into as few sequences of bounded length as possible.

Bulk-synchronous best fit.  Documents are range-sorted by length over the cluster,
so a document is known by its length and its rank among documents of that length.
In each round a sweep over the sorted lengths and gaps gives every document the
smallest gap that holds it.  Where several want the same gap, ranks decide who takes
which.  Then all gaps are updated at once, and what found no room tries again or
opens new sequences.

A sweep works on runs of equal length.  There are fewer of them than tokens in a
sequence, whatever the number of documents, so planning costs the same for any
corpus; only ranking and placing touch the documents, each once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.tokens import token_pieces, tokenizer_file
from tagstream.sources.tables import read_table
from tagstream.workspace import ensure_checkpoint_dir

SEQUENCE_TOKENS = 2048
_TASK_BITS = 33  # monotonically_increasing_id: the task above, the place in it below

#: Documents of one length, by rank, and the sequences they go to, one each.
Run = tuple[int, int, int, int, int]  # length, first rank, documents, first sequence, offset


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` documents of each length."""
    placed: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # sequences (first, how many) by gap
    waiting = {n: (0, c) for n, c in counts.items() if c}  # first rank, how many
    sequences = 0

    def put(length: int, number: int, first: int, gap: int, to: dict) -> None:
        rank, left = waiting.pop(length)
        placed.append((length, rank, number, first, capacity - gap))
        if left > number:
            waiting[length] = rank + number, left - number
        if gap > length:
            to.setdefault(gap - length, []).append((first, number))

    def open_sequences(length: int, number: int) -> None:
        nonlocal sequences
        put(length, number, sequences, capacity, gaps)
        sequences += number

    for length in [n for n in waiting if 2 * n > capacity]:  # no two of these share a sequence
        open_sequences(length, waiting[length][1])
    while waiting:
        free: list[tuple[int, int, int]] = []  # gaps passed so far, the smallest last
        after: dict[int, list[tuple[int, int]]] = {}
        for size in sorted({*gaps, *waiting}, reverse=True):
            free += [(size, *s) for s in gaps.get(size, [])]
            while free and size in waiting:
                gap, first, number = free.pop()
                used = min(number, waiting[size][1])
                put(size, used, first, gap, after)
                if used < number:
                    free.append((gap, first + used, number - used))
        for gap, first, number in free:
            after.setdefault(gap, []).append((first, number))
        gaps = after
        if waiting:
            # As many new sequences as the documents left over need beyond the usable gaps.
            need = sum(n * c for n, (_, c) in waiting.items())
            least, most = min(waiting), max(waiting)
            need -= sum(g * c for g, own in gaps.items() if g >= least for _, c in own)
            new = max(-(-need // capacity), int(max(gaps, default=0) < most))
            for length in sorted(waiting, reverse=True):
                if new <= 0:
                    break
                number = min(new, waiting[length][1])
                open_sequences(length, number)
                new -= number
    return placed


def best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with columns sequence_id and offset, which replace any of those names.

    Column ``length`` (1 to ``capacity``) is what is packed; a length outside that
    range is an error.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.drop("sequence_id", "offset")
    ranked = (
        pieces.repartitionByRange("length", F.xxhash64(*pieces.columns))
        .sortWithinPartitions("length")
        .withColumn("_at", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = {r[0]: r[1] for r in ranked.groupBy("length").count().collect()}  # at most one row for each length
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    runs = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    # Rank in the whole order: rows in earlier tasks, then the place in the own task.
    tasks = ranked.groupBy(F.shiftright("_at", _TASK_BITS).alias("task")).count().orderBy("task").collect()
    before = np.zeros(max([0, *(r["task"] for r in tasks)]) + 2, np.int64)
    for r in tasks:
        before[r["task"] + 1] = r["count"]
    smaller = np.zeros(capacity + 2, np.int64)
    for length, n in counts.items():
        smaller[length + 1] = n
    places = spark.sparkContext.broadcast((np.cumsum(before), np.cumsum(smaller), runs))
    schema = T.StructType([*pieces.schema.fields, *(T.StructField(c, T.LongType()) for c in ("sequence_id", "offset"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row, first_of_length, runs = places.value
        starts = first_of_length[runs[:, 0]] + runs[:, 1]
        for batch in batches:
            at = batch.column("_at").to_numpy()
            row = first_row[at >> _TASK_BITS] + (at & ((1 << _TASK_BITS) - 1))
            own = np.searchsorted(starts, row, side="right") - 1
            sequence = runs[own, 3] + row - starts[own]
            columns = [*batch.drop_columns(["_at"]).columns, pa.array(sequence), pa.array(runs[own, 4])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them; only those longer than a sequence are cut."""
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, definition, capacity, with_ids=with_ids).checkpoint()  # ranging reads them twice
    return best_fit(pieces, capacity)


def document_sequences(spark, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
