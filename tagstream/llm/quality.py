"""Text quality scores from an additive model over simple properties of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm import additive_model
from tagstream.llm.additive_model import AdditiveModel
from tagstream.llm.labelled import held_out, training_sample
from tagstream.llm.words import mix, slices, split_words
from tagstream.sources.tables import read_table

THRESHOLD = 0.3
SAMPLE_PER_CLASS = 8000
#: Kinds of bytes whose share of the text is a feature.
_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "other script": range(128, 256),
    "sentence mark": b".,;?",
    "exclamation": b"!",
    "symbol": b"#$%&*+<=>@\\^_`{|}~",
    "line end": b"\n",
}
FEATURES = [*_CLASSES, "words", "word length", "distinct words", "repeated neighbours", "distinct pairs", "words without letters", "words ending in a symbol"]


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; all zero for texts without words."""
    words = split_words(texts)
    n, count = len(words.counts), np.maximum(words.counts, 1)
    owner = np.repeat(np.arange(n), words.counts)
    out = np.zeros((n, len(FEATURES)))
    if not len(words.starts):
        return out
    # Bytes from a text's first word to the next text's belong to it.
    place = np.append(words.starts, len(words.data))[words.first]
    size = np.maximum(np.diff(place), 1)
    for i, members in enumerate(_CLASSES.values()):
        kind = np.zeros(256, bool)
        kind[list(members)] = True
        sums = np.concatenate([[0], np.cumsum(kind[words.data])])
        out[:, i] = (sums[place[1:]] - sums[place[:-1]]) / size
        if i == 0:
            letters = kind.copy()
        elif i in (1, 3):
            letters |= kind
        elif i == 6:
            symbol = kind
    share = lambda flag: np.bincount(owner, flag, n) / count

    def distinct(at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        own = mix(hashes + mix(owner[at].astype(np.uint64)))  # told apart by text
        return np.bincount(owner[at][np.unique(own, return_index=True)[1]], minlength=n)

    i = len(_CLASSES)
    out[:, i] = np.log1p(words.counts)
    out[:, i + 1] = share(words.ends - words.starts)
    every = np.arange(len(owner))
    out[:, i + 2] = distinct(every, words.hashes) / count
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    out[:, i + 3] = share(again)
    at, pairs = words.runs(2)
    out[:, i + 4] = distinct(at, pairs) / count
    sums = np.concatenate([[0], np.cumsum(letters[words.data])])
    out[:, i + 5] = share(sums[words.ends] == sums[words.starts])
    out[:, i + 6] = share(symbol[words.data[words.ends - 1]])
    return out


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows_per_class: int = SAMPLE_PER_CLASS) -> AdditiveModel:
    """Train on a bounded sample of labelled documents; only their features reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column("label")], names=["x", "label"])

    rows = training_sample(docs, labels, "quality", rows_per_class).mapInArrow(run, "x array<double>, label int").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    return additive_model.fit(x, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with a column quality (0 to 1), which replaces any of that name.

    Whole texts are read; null counts as empty, and empty texts get a score too.  An
    empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.append_column("quality", pa.array(shared.value.predict(features(batch.column("text")))))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("quality", T.DoubleType())]))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )
