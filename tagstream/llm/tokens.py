"""Token ids of whole documents, with one encoding for each distinct word.

A subword tokenizer that never joins characters across white space gives a text the
ids of its words one after the other, whether letters and marks count as one word or two.  Each Python worker therefore remembers the
ids of the words it has met, and only new ones go through the tokenizer.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagstream.llm.words import slices, split_words

#: Words that a worker remembers; beyond it, the memory starts afresh.
REMEMBERED = 400_000
# Letters, digits and marks are separate pieces to the tokenizer, so texts are parted between
# them.  An apostrophe may belong to letters, and an upright bar to a special token.
_KINDS = np.zeros(256, np.uint8)
for _b in range(0x21, 0x7F):
    _KINDS[_b] = 1 if chr(_b).isalpha() else 2 if chr(_b).isdigit() else 3 if chr(_b) not in "'|" else 0
# What lower-casing and composing leave letter by letter, and runs of marks.
_ONE_PIECE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{}~]+")
# Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Ids of texts, as arrays of unsigned 32-bit numbers."""

    def __init__(self, definition: str):
        import tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[int, bytes] = {}  # by the word's hash
        sample = ["the", "Word", "ÉCOLE", "größe", "...", "ofthings", "$", "20391", "(!?"]
        self.direct = [self._plain(w) for w in sample] == self._full(sample)

    def _full(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _plain(self, word: str) -> bytes | None:
        """Ids from the vocabulary alone, which is several times faster; None for unusual words."""
        if _ONE_PIECE.fullmatch(word):
            word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
        if word.isascii() and word.isdigit():
            return array("I", [t.id for digit in word for t in self.model.tokenize(digit)]).tobytes()
        return None

    def _encode(self, words: list[str]) -> list[bytes]:
        found = [self._plain(w) if self.direct else None for w in words]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(rest, self._full([words[i] for i in rest])):
            found[i] = ids
        return found

    def __call__(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        words = split_words(texts, kinds=_KINDS if self.direct else None)
        hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, h in enumerate(keys) if h not in known]
        data, spans = words.data.tobytes(), first[new]
        found = self._encode([data[a:b].decode() for a, b in zip(words.starts[spans].tolist(), words.ends[spans].tolist())])
        known.update(zip([keys[i] for i in new], found))
        # Ids of the distinct words one after the other, then those of every word in the texts.
        parts = [known[h] for h in keys]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins, own = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.concatenate([[0], np.cumsum(own)])
        ids = np.frombuffer(b"".join(parts), "<u4")[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], own)]
        bounds = ends[words.first].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def token_pieces(docs: DataFrame, definition: str, size: int, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Cut each document's ids, and a last id ``end``, into pieces of at most ``size``.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, ids.  A null
    or empty text is one piece with the id ``end``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fields = [
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
    ]
    last = np.array([end], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        for batch in slices(batches, "text"):
            row, piece, pieces = [], [], []
            for i, ids in enumerate(encode(batch.column("text"))):
                ids = np.append(ids, last)
                for k in range(-(-len(ids) // size)):
                    row.append(i)
                    piece.append(k)
                    pieces.append(ids[k * size : (k + 1) * size])
            number = np.array(piece, np.int32)
            columns = [
                batch.column("doc_id").take(pa.array(row, pa.int64())),
                pa.array(number),
                pa.array(number.astype(np.int64) * size),
                pa.array([len(p) for p in pieces], pa.int64()),
                pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
            ]
            if with_ids:
                columns.append(pa.array([p.view("<i4") for p in pieces], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", "text").mapInArrow(run, T.StructType(fields))
