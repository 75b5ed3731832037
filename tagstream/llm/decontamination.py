"""Find benchmark items in documents, edits included.

An item matches where some passage of a document turns into it with few word edits.
Edit distance is hard to search by, so windows as long as an item are embedded by a
random walk: each step writes the current word, then moves on or stays, as a random
bit for that word and step says.  Walks over similar words soon fall into step, so
their embeddings differ in few places, and a few sampled places often agree.  Repeats
with new walks and places bring the share of matches found to ``LeakSettings.recall``.
Around each find the exact edit distance of the best passage is taken.

One walk over a long window would lose its way after many edits.  Long items are
therefore embedded in stretches of equal length, each with a walk of its own; one of
them has no more than its share of the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tagstream.llm.words import Words, mix, slices, span_hashes, split_words
from tagstream.sources.tables import read_table

#: ASCII characters that end a word here: all but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Characters of scripts that put no spaces between words; each is a word here.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_WIDE_MARKS = r"[\x{3000}-\x{3003}\x{3008}-\x{301F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF3D}\x{FF5B}-\x{FF65}]"
_SLOTS = 1 << 21
_LONGEST_STRETCH = 27  # words of one walk; lengths are bits of a 32-bit number
_PLACES = 2  # sampled places of an embedding that must agree
_MOST_REPEATS = 96
_AT_ONCE = 1 << 20  # array entries handled at a time
_EDIT = 1 << 32  # an edit in the distances below, whose low half tells where the passage starts
_ODD = np.uint64(0x9FB21C651E98DF25)


@dataclass(frozen=True)
class LeakSettings:
    """An item of n words matches with up to ``edits`` * n word edits."""

    edits: float = 0.2
    least_words: int = 8  # shorter items match without edits only
    recall: float = 0.995  # share of stretches found that have as many edits as they may
    items_at_once: int = 20_000  # larger benchmarks take several passes


def _words(texts: pa.Array) -> Words:
    if pc.any(pc.match_substring_regex(texts, _UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, _WIDE_MARKS, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return split_words(texts, SEPARATORS, lower=True)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Cut entries of these sizes into slices of about _AT_ONCE in total."""
    part = np.cumsum(sizes) // _AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


class Walks:
    """Random walks over stretches of ``size`` words, with places sampled from their embeddings.

    There are as many repeats as it takes to find the share ``recall`` of made-up
    stretches with ``edits`` random edits, half of them with all edits in one place.
    """

    def __init__(self, size: int, edits: int, recall: float):
        rng = np.random.default_rng(size)
        self.size = size
        self.repeats = _MOST_REPEATS
        # A walk takes two steps a word; its last part depends on what follows the passage.
        self.places = np.sort(rng.integers(0, max(1, size * 3 // 2), (_MOST_REPEATS, _PLACES)), axis=1)
        self.salts = rng.integers(1, 2**62, (size * 3 // 2 + 1, _MOST_REPEATS), dtype=np.uint64)
        trials = 1000
        plain = rng.integers(1, 2**62, (trials, size), dtype=np.uint64)
        edited = np.stack([_edited(row, edits, i % 2 == 0, rng) for i, row in enumerate(plain)])
        starts = np.arange(trials) * size
        same = self.keys(plain.ravel(), starts, starts + size) == self.keys(edited.ravel(), starts, starts + size)
        enough = np.flatnonzero(np.logical_or.accumulate(same, axis=1).mean(axis=0) >= recall)
        self.repeats = int(enough[0]) + 1 if len(enough) else _MOST_REPEATS

    def keys(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each window of codes[start:end] and each repeat, a hash of the sampled places."""
        places = self.places[: self.repeats]
        at = np.repeat(start[:, None], self.repeats, axis=1)
        found = np.tile(np.arange(self.repeats, dtype=np.uint64) * _ODD + np.uint64(self.size), (len(start), 1))
        for step in range(int(places.max()) + 1):
            word = np.where(at < end[:, None], codes[np.minimum(at, len(codes) - 1)], np.uint64(0))
            for k in range(_PLACES):
                now = np.flatnonzero(places[:, k] == step)
                found[:, now] = mix(found[:, now] * _ODD + word[:, now])
            # The top bit of a product depends on all bits of the word.
            at += ((word ^ self.salts[step, : self.repeats]) * _ODD >> np.uint64(63)).astype(np.int64)
        return found


def _edited(codes: np.ndarray, edits: int, together: bool, rng: np.random.Generator) -> np.ndarray:
    """``codes`` with random edits, cut or filled up to the old length."""
    words = codes.tolist()
    last = len(words) - edits + 1
    places = rng.integers(last) + np.arange(edits) if together else rng.integers(0, last, edits)
    for i, kind in zip(places.tolist(), rng.integers(0, 3, edits).tolist()):
        words[i : i + (kind != 0)] = [int(rng.integers(1, 2**62))] * (kind != 1)
    words += rng.integers(1, 2**62, edits).tolist()
    return np.array(words[: len(codes)], np.uint64)


def _table(keys: np.ndarray, items: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted keys with their items and places in them, behind a table of the slots in use."""
    order = np.argsort(keys, kind="stable")
    slots = np.zeros(_SLOTS, bool)
    slots[_slot(keys)] = True
    return slots, keys[order], items[order], places[order]


class LeakIndex:
    """Benchmark items, prepared for the search in documents."""

    def __init__(self, ids: list, texts: pa.Array, settings: LeakSettings):
        words = _words(texts)
        rows = np.flatnonzero(words.counts)
        self.ids = [ids[i] for i in rows]
        self.length = words.counts[rows]
        self.codes = words.hashes
        self.first = words.first[rows]
        self.allowed = np.where(self.length < settings.least_words, 0, np.floor(self.length * settings.edits + 1e-9)).astype(np.int64)
        # Which words an item has, for all items in one table; a chance hit only costs time.
        self.has = np.zeros(_SLOTS * 8, bool)
        self.has[self._member(np.repeat(np.arange(len(rows)), self.length), words.hashes)] = True

        # Short items allow no edits and are looked up as they are.
        self.short = []
        edited = self.length >= settings.least_words
        for n in np.unique(self.length[~edited]):
            own = np.flatnonzero(self.length == n)
            keys = span_hashes(words.hashes, self.first[own], self.first[own] + n)
            self.short.append((int(n), *_table(keys, own, np.zeros(len(own), np.int64))))

        count = -(-self.length // _LONGEST_STRETCH)
        size = -(-self.length // count)
        # Stretches may overlap by a few words, whose edits count twice.
        edits = (self.allowed + count * size - self.length) // count
        self.pairs = np.zeros(_SLOTS, np.uint32)  # for each word pair, the stretch lengths of its items
        at, hashes = words.runs(2)
        owner = np.repeat(np.arange(len(rows)), self.length)[at]
        np.bitwise_or.at(self.pairs, _slot(hashes[edited[owner]]), np.uint32(1) << size[owner[edited[owner]]].astype(np.uint32))
        self.stretches = []
        for n in np.unique(size[edited]):
            own = np.flatnonzero(edited & (size == n))
            most = int(edits[own].max())
            item = np.repeat(own, count[own])
            number = np.arange(len(item)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
            place = number * (self.length[item] - n) // np.maximum(count[item] - 1, 1)
            walks = Walks(int(n), most, settings.recall)
            keys = walks.keys(words.hashes, self.first[item] + place, self.first[item] + place + n)
            self.stretches.append((walks, most, *_table(keys.ravel(), *(np.repeat(c, keys.shape[1]) for c in (item, place)))))

    def _member(self, item: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (mix(codes + item.astype(np.uint64) * _ODD) >> np.uint64(40)).astype(np.int64)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Best match of each item in each text: text number, item, first word, edits."""
        words = _words(texts)
        found = [(np.zeros(0, np.int64),) * 4]
        for size, *table in self.short:
            at, hashes = words.runs(size)
            found += self._candidates(words, at, hashes[:, None], *table)
        if self.stretches:
            at, hashes = words.runs(2)
            known = np.zeros(len(words.hashes), np.uint32)
            known[at] = self.pairs[_slot(hashes)]
            end = np.repeat(words.first[1:], words.counts)
            for walks, most, *table in self.stretches:
                # An edit spoils two pairs at most, so poorer windows hold no match.
                sums = np.concatenate([[0], np.cumsum(known >> np.uint32(walks.size) & np.uint32(1), dtype=np.int64)])
                reach = np.minimum(np.arange(len(known)) + walks.size + most - 1, len(known))
                at = np.flatnonzero(sums[reach] - sums[:-1] >= walks.size - 1 - 2 * most)
                for part in _parts(np.full(len(at), walks.repeats * 4)):
                    here = at[part]
                    keys = walks.keys(words.hashes, here, np.minimum(here + walks.size, end[here]))
                    found += self._candidates(words, here, keys, *table)
        text, item, begin, edits = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((begin, edits, item, text))
        text, item, begin, edits = (c[order] for c in (text, item, begin, edits))
        best = np.ones(len(text), bool)
        best[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
        return text[best], item[best], begin[best], edits[best]

    def _candidates(self, words: Words, at: np.ndarray, hashes: np.ndarray, slots, keys, items, places) -> Iterator[tuple[np.ndarray, ...]]:
        """Verified matches of the items that have a key among the ``hashes`` of the windows at ``at``."""
        window, repeat = np.nonzero(slots[_slot(hashes)])
        hashes = hashes[window, repeat]
        low, high = (np.searchsorted(keys, hashes, side=s) for s in ("left", "right"))
        for part in _parts(high - low):
            count = (high - low)[part]
            entry = np.repeat(low[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
            near = np.repeat(at[window[part]], count)
            text = np.searchsorted(words.first, near, side="right") - 1
            item = items[entry]
            # Starts that are close together are verified as one.
            step = self.allowed[item] + 1
            yield self._verify(words, *_distinct(text, item, (near - places[entry]) // step * step))

    def _verify(self, words: Words, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """Those items that match from ``start`` on, or from up to as many words later as they may have edits: text, item, first word, edits."""
        found = [(np.zeros(0, np.int64),) * 4]
        spare = self.allowed[item]
        low = np.maximum(start - spare, words.first[text])
        high = np.minimum(start + self.length[item] + 2 * spare, words.first[text + 1])
        for length in np.unique(self.length[item]):
            same = np.flatnonzero(self.length[item] == length)
            for part in _parts(np.full(len(same), 2 * length)):
                rows = same[part]
                # A match has all but the edited words of its item.
                at = low[rows][:, None] + np.arange((high - low)[rows].max())
                inside = at < high[rows][:, None]
                codes = words.hashes[np.minimum(at, len(words.hashes) - 1)]
                shared = (inside & self.has[self._member(item[rows][:, None], codes)]).sum(axis=1)
                use = shared >= length - spare[rows]
                rows, codes, inside = rows[use], codes[use], inside[use]
                if len(rows):
                    edits, begin = self._distances(codes, inside, item[rows], int(length))
                    ok = edits <= spare[rows]
                    rows = rows[ok]
                    found.append((text[rows], item[rows], low[rows] + begin[ok] - words.first[text[rows]], edits[ok]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def _distances(self, codes: np.ndarray, inside: np.ndarray, item: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Least word edit distance of each item to any passage of its row of codes, and that passage's start."""
        own = self.codes[self.first[item][:, None] + np.arange(length)]
        places = np.arange(length + 1) * _EDIT
        row = np.tile(places, (len(item), 1))
        least = row[:, -1].copy()
        for i in range(codes.shape[1]):
            after = np.empty_like(row)
            after[:, 0] = i + 1
            after[:, 1:] = np.minimum(row[:, 1:] + _EDIT, row[:, :-1] + (own != codes[:, i, None]) * _EDIT)
            row = np.minimum.accumulate(after - places, axis=1) + places
            least = np.where(inside[:, i], np.minimum(least, row[:, -1]), least)
        return least // _EDIT, least % _EDIT


def _distinct(text: np.ndarray, item: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.lexsort((start, item, text))
    text, item, start = text[order], item[order], start[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] != start[:-1])
    return text[new], item[new], start[new]


def find_leaks(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, first_word, edits.

    One row for each item in each row of ``docs``, at its closest match.  Words are
    compared without case and punctuation; in scripts without spaces each character is
    a word.  Short items match without edits only.  Null texts and items count as empty and
    match nothing.  Repeated documents or items are reported each.  An empty table on
    either side gives an empty result.
    """
    spark = docs.sparkSession
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("item_id", benchmark.schema["item_id"].dataType),
            T.StructField("first_word", T.LongType()),
            T.StructField("edits", T.LongType()),
        ]
    )
    item_type = to_arrow_schema(schema).field("item_id").type
    passes = max(1, -(-benchmark.count() // settings.items_at_once))
    result = spark.createDataFrame([], schema)
    # Some items more than the average may fall into a pass; it stays near its bound.
    for number in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).select("item_id", "text").collect()
        index = spark.sparkContext.broadcast(LeakIndex([r[0] for r in part], pa.array([r[1] for r in part], pa.string()), settings))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                text, item, begin, edits = index.value.search(batch.column("text"))
                found = pa.array([index.value.ids[i] for i in item], item_type)
                columns = [batch.column("doc_id").take(pa.array(text)), found, pa.array(begin), pa.array(edits)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        result = result.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def document_leaks(spark, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
