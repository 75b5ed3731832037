"""From raw documents to packed training sequences, in five stages.

A null text counts as empty.  Rows with a null or repeated id are documents of their own,
further columns are kept as they are until packing, and an empty table stays empty.

Each stage is a function of (spark, docs, data_dir).  Its result is written as
Parquet under ``spark.checkpoint.dir`` and read again as the next stage's documents,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.decontamination import find_leaks
from tagstream.llm.exact_dedup import exact_duplicates
from tagstream.llm.jaccard_join import near_duplicates
from tagstream.llm.packing import pack_documents
from tagstream.llm.rows import numbered, stored
from tagstream.llm.tokens import tokenizer_file
from tagstream.llm.toxicity import THRESHOLD, fit_on_labels, score_texts
from tagstream.sources.tables import read_table, table_path
from tagstream.workspace import new_run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Stored ``docs`` without the rows whose numbers ``dropped`` lists in column _row.

    Rows are told apart by their place in the files, as ids may repeat or be null.
    """
    # Packed, so that a column of any name in ``docs`` stays apart from the number.
    rows = numbered(docs, F.struct("*").alias("document"))
    return rows.join(dropped.select("_row"), "_row", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have a toxic passage."""
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_texts(docs, model).where(F.col("toxicity") < THRESHOLD).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    docs = stored(docs)
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs = stored(docs)
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark, edited or not."""
    docs = stored(docs)
    leaks = find_leaks(numbered(docs, "text").withColumnRenamed("_row", "doc_id"), read_table(spark, data_dir, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias("_row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the remaining documents into tokens and pack them into sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
