"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one id in five, by CRC-32."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Texts with 0/1 labels: at most ``rows_per_class`` of each class, none held out.

    The ids are chosen by a hash, so the sample is the same whatever the order of
    the rows.  Returns columns text and label.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label")
    )
    pick = lambda value: usable.where(F.col("label") == value).distinct().orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class)
    chosen = F.broadcast(pick(0).unionByName(pick(1)))  # two bounded lists of ids
    return docs.join(chosen, docs["doc_id"] == chosen["_id"]).select(F.coalesce(docs["text"], F.lit("")).alias("text"), "label")
