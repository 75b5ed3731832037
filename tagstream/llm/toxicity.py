"""Toxicity scores from a recurrent network that reads every window of a text.

Each word enters the network as how strongly the word itself, and the letter
triples in it, mark toxic documents.  A two-way gated recurrent network with
attention pooling scores overlapping windows of words; a document scores as its
most toxic window.  Training picks, for each labelled document, the window that
now scores highest, so that a label for a long text teaches the right passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.labelled import held_out, training_sample
from tagstream.llm.recurrent import Adam, Params, forward, gradients, new_network
from tagstream.llm.words import NON_LETTERS, Words, slices, split_words
from tagstream.sources.tables import read_table

WINDOW, STRIDE = 48, 24
HIDDEN = 8
INPUTS = 4
SAMPLE_PER_CLASS = 1500
THRESHOLD = 0.5
_SLOTS = 1 << 20
_GROUP = 4096  # windows that run through the network together

# Letters a to z are 1 to 26, other bytes share the rest of 5 bits, and 0 is no letter.
_LETTER = np.array([0 if b in NON_LETTERS else (b | 32) - 96 if b < 128 else 27 + b % 5 for b in range(256)], np.int32)


def _triples(words: Words) -> np.ndarray:
    """Code of the letter triple around each byte."""
    code = np.zeros(len(words.data) + 2, np.int32)
    code[1:-1] = _LETTER[words.data]
    return (code[:-2] << 10) | (code[1:-1] << 5) | code[2:]


@dataclass
class ToxicityModel:
    word_hash: np.ndarray = field(default_factory=lambda: np.zeros(_SLOTS, np.uint64))
    word_odds: np.ndarray = field(default_factory=lambda: np.zeros(_SLOTS, np.float32))
    triple_odds: np.ndarray = field(default_factory=lambda: np.zeros(1 << 15, np.float32))
    net: Params = field(default_factory=lambda: new_network(INPUTS, HIDDEN))

    def inputs(self, words: Words) -> np.ndarray:
        """Inputs of each word, and a last row of zeros for places without a word."""
        x = np.zeros((len(words.starts) + 1, INPUTS), np.float32)
        if len(words.starts):
            slot = (words.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
            x[:-1, 0] = np.where(self.word_hash[slot] == words.hashes, self.word_odds[slot], 0)
            odds = np.where(_LETTER[words.data] > 0, self.triple_odds[_triples(words)], 0)
            x[:-1, 1] = np.add.reduceat(odds, words.starts) / (words.ends - words.starts)
            x[:-1, 2] = np.maximum.reduceat(odds, words.starts)
            x[:-1, 3] = 1
        return x

    def window_logits(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Logit of each window; ``at`` has the words of each, -1 where there is none."""
        out = np.empty(len(at), np.float32)
        for i in range(0, len(at), _GROUP):
            part = at[i : i + _GROUP].T
            out[i : i + _GROUP] = forward(self.net, x[part], (part >= 0).astype(np.float32))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words = _letters_only(texts)
        at, first = windows(words.first)
        logits = self.window_logits(self.inputs(words), at)
        return 1 / (1 + np.exp(-np.maximum.reduceat(logits, first).astype(np.float64)))


def _letters_only(texts: pa.Array) -> Words:
    return split_words(texts, NON_LETTERS, lower=True)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows, -1 for none, and the first window of each text.

    A text has one window at least.  Consecutive windows share half their words.
    """
    counts = np.diff(first)
    n = np.maximum(1, -(-(counts - (WINDOW - STRIDE)) // STRIDE))
    start_window = np.concatenate([[0], np.cumsum(n)])
    text = np.repeat(np.arange(len(n)), n)
    begin = first[text] + (np.arange(start_window[-1]) - start_window[text]) * STRIDE
    at = begin[:, None] + np.arange(WINDOW)
    return np.where(at < first[text + 1][:, None], at, -1), start_window[:-1]


def _log_odds(keys: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how strongly each marks toxic texts; rare keys shrink towards 0."""
    distinct, which = np.unique(keys, return_inverse=True)
    which, texts = np.divmod(np.unique(which * len(toxic) + texts), len(toxic))  # once for each text
    bad = np.bincount(which, toxic[texts], len(distinct))
    seen = np.bincount(which, minlength=len(distinct))
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((seen - bad + 0.5) / ((1 - toxic).sum() + 1))
    return distinct, (odds * seen / (seen + 10)).astype(np.float32)


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 300, rate: float = 0.01) -> ToxicityModel:
    """Train on texts with 0/1 labels.  Without both labels, all texts score low."""
    model = ToxicityModel()
    toxic = np.asarray(toxic, np.float32)
    if toxic.min(initial=1) == toxic.max(initial=0) or not len(toxic):
        model.net["out"][:] = 0
        model.net["bias"][:] = -5
        return model
    # Slice by slice, as the arrays behind the words take far more room than the texts.
    parts = [p.column("text") for p in slices([pa.record_batch([texts], names=["text"])], "text", 1_000_000)]
    hashes, counts, triples = [], [], []
    for part in parts:
        words = _letters_only(part)
        owner = np.repeat(np.arange(len(part)), words.counts) + sum(map(len, counts))
        inside = np.flatnonzero(_LETTER[words.data] > 0)
        holder = owner[np.searchsorted(words.starts, inside, side="right") - 1]
        triples.append(np.unique((holder << 15) | _triples(words)[inside]))
        hashes.append(words.hashes)
        counts.append(words.counts)
    counts = np.concatenate(counts)
    keys, odds = _log_odds(np.concatenate(hashes), np.repeat(np.arange(len(toxic)), counts), toxic)
    order = np.argsort(np.abs(odds))  # of words that share a slot, the most telling stays
    slot = (keys[order] & np.uint64(_SLOTS - 1)).astype(np.int64)
    model.word_hash[slot], model.word_odds[slot] = keys[order], odds[order]
    triples = np.concatenate(triples)
    keys, odds = _log_odds(triples & 0x7FFF, triples >> 15, toxic)
    model.triple_odds[keys] = odds

    x = np.concatenate([*(model.inputs(_letters_only(part))[:-1] for part in parts), np.zeros((1, INPUTS), np.float32)])
    at, first = windows(np.concatenate([[0], np.cumsum(counts)]))
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
    value = x[at, 0].max(axis=1)  # at first, the window with the most telling word
    adam, rng = Adam(model.net, rate), np.random.default_rng(1)
    while adam.n < steps:
        if adam.n:
            value = model.window_logits(x, at)
        best = np.lexsort((value, text))[np.append(first[1:], len(at)) - 1]
        for rows in np.array_split(rng.permutation(len(best)), max(1, len(best) // 128)):
            part = at[best[rows]].T
            adam.step(gradients(model.net, x[part], (part >= 0).astype(np.float32), toxic[rows])[1])
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that are not held out."""
    sample = training_sample(docs, labels, "toxic", rows_per_class).toArrow()
    return fit(pa.concat_arrays(sample["text"].chunks or [pa.array([], pa.string())]), sample["label"].to_numpy())


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column toxicity (0 to 1), which replaces any of that name.

    Whole texts are read.  Null and empty texts get the score of a window without
    words.  An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = pa.array(shared.value.score(batch.column("text")), pa.float64())
            yield batch.append_column("toxicity", score)

    return docs.mapInArrow(run, schema)


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
