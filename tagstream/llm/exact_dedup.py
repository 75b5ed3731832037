"""Exact deduplication by naming blocks: equal texts get equal integer names.

Each text, without its white space, is cut into blocks of a fixed size.  Sorting
all blocks of the corpus gives each distinct block an integer name.  Pairs of
adjacent names are then named the same way, level by level, until one name is
left for each text.  Names come from comparing contents, not from hashing, so two
texts share a name only if they are equal.

A sort splits a block that a third of the corpus shares over many tasks, which an
aggregation by content could not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.rows import numbered
from tagstream.sources.tables import read_table
from tagstream.workspace import ensure_checkpoint_dir

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_TASK_BITS = 40  # a name is the task's number and the place of the key's first row there


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the runs of equal keys in one sorted partition.

    A last batch lists the keys that share the partition's first or last hash, as
    other partitions may hold them too.
    """
    from pyspark import TaskContext

    base = TaskContext.get().partitionId() << _TASK_BITS
    seen, last, name, head, tail, schema = 0, None, base, None, None, None
    edges: dict[int, tuple[int, bytes]] = {}
    open_edges: dict[int, tuple[int, bytes]] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        key, hashes = batch.column("_key"), batch.column("_hash").to_numpy()
        new = pa.concat_arrays([pa.array([last is None or key[0].as_py() != last]), pc.not_equal(key[1:], key[:-1])])
        at = pa.array(np.arange(base + seen, base + seen + len(key)))
        names = pc.fill_null_forward(pc.if_else(new, at, pa.scalar(None, pa.int64()))).fill_null(name)
        head = hashes[0] if head is None else head
        if hashes[-1] != tail:
            tail, open_edges = hashes[-1], {}
        starts = new.to_numpy(zero_copy_only=False)
        for found, value in ((edges, head), (open_edges, tail)):
            for i in np.flatnonzero(starts & (hashes == value)).tolist():
                found[names[i].as_py()] = int(value), key[i].as_py()
        last, name, seen = key[-1].as_py(), names[-1].as_py(), seen + len(key)
        rest = batch.drop_columns(["_key", "_hash"])
        schema = pa.schema([*rest.schema, ("_name", pa.int64()), ("_edge", pa.int64()), ("_content", pa.binary())])
        nothing = [pa.nulls(len(key), f.type) for f in list(schema)[-2:]]
        yield pa.RecordBatch.from_arrays([*rest.columns, names, *nothing], schema=schema)
    edges |= open_edges
    if edges:
        own = {"_name": list(edges), "_edge": [h for h, _ in edges.values()], "_content": [k for _, k in edges.values()]}
        columns = [pa.array(own.get(f.name, [None] * len(edges)), f.type) for f in schema]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def name_by_sorting(df: DataFrame, key: str) -> DataFrame:
    """Replace binary column ``key`` by a bigint of the same name: equal keys, equal numbers.

    The rows are sorted on a hash of the key and the key itself; the hash keeps the
    range bounds small.  Rows of one key are ranged on their other columns, so a
    frequent key spans several tasks and gets a name in each.  The keys at the
    edges of the tasks, about two for each task, tell which of those names are the
    same.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.withColumnRenamed(key, "_key")
    others = [c for c in rows.columns if c != "_key"]
    rows = rows.select(*others, "_key", F.xxhash64("_key").alias("_hash"))
    added = [T.StructField("_name", T.LongType()), T.StructField("_edge", T.LongType()), T.StructField("_content", T.BinaryType())]
    schema = T.StructType([T.StructField(c, rows.schema[c].dataType) for c in others] + added)
    named = (
        rows.repartitionByRange("_hash", F.xxhash64(*others))
        .sortWithinPartitions("_hash", "_key")
        .mapInArrow(_name_runs, schema)
        .checkpoint()
    )
    same: dict[int, int] = {}
    names: dict[bytes, int] = {}
    now = None
    edges = named.where(F.col("_edge").isNotNull()).select("_edge", "_content", "_name")
    for edge in edges.orderBy("_edge", "_name").toLocalIterator():
        if edge["_edge"] != now:
            now, names = edge["_edge"], {}
        first = names.setdefault(bytes(edge["_content"]), edge["_name"])
        if first != edge["_name"]:
            same[edge["_name"]] = first
    result = named.where(F.col("_edge").isNull()).drop("_edge", "_content").withColumnRenamed("_name", key)
    if same:  # about one row for each task at most
        alias = spark.createDataFrame(list(same.items()), "_from bigint, _to bigint")
        result = result.join(F.broadcast(alias), F.col(key) == F.col("_from"), "left")
        result = result.withColumn(key, F.coalesce("_to", key)).drop("_from", "_to")
    return result


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Identity of each text without its white space: columns _level and _name.

    Also returns _row (a number for the row), _id (the document's id), _chars
    (code points of the original text) and _sha (SHA-256 of the text without
    white space).  A null text counts as empty.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    squeezed = F.regexp_replace(text, WHITE_SPACE, "")
    rows = numbered(docs, F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).select(
        "_row",
        "_id",
        F.length(text).cast("bigint").alias("_chars"),
        F.encode(squeezed, "UTF-8").alias("_bytes"),
    ).withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.octet_length("_bytes") / BLOCK_BYTES)).cast("int"))
    cut = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda i: F.col("_bytes").substr(i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = rows.select(
        "_row", "_id", "_chars", "_blocks", F.sha2("_bytes", 256).alias("_sha"), F.posexplode(cut).alias("_at", "_name")
    )
    # What describes the document travels with its first block only.
    head = F.col("_at") == 0
    blocks = blocks.withColumns({c: F.when(head, F.col(c)) for c in ("_id", "_chars", "_sha")})

    level, finished = 0, []
    named = name_by_sorting(blocks, "_name")
    longest = named.agg(F.max("_blocks")).first()[0] or 1
    while True:
        done = named.where(F.col("_blocks") == 1)
        finished.append(done.select("_row", "_id", "_chars", "_sha", F.lit(level).alias("_level"), "_name"))
        if longest == 1:
            break
        pair = lambda odd: F.max(F.when(F.col("_at") % 2 == odd, F.col("_name")))
        pairs = (
            named.where(F.col("_blocks") > 1)
            .groupBy("_row", F.floor(F.col("_at") / 2).cast("int").alias("_next"))
            .agg(
                *(F.max(c).alias(c) for c in ("_id", "_chars", "_sha")),
                F.ceil(F.max("_blocks") / 2).cast("int").alias("_blocks"),
                F.concat_ws(",", pair(0).cast("string"), pair(1).cast("string")).cast("binary").alias("_name"),
            )
            .withColumnRenamed("_next", "_at")
        )
        named = name_by_sorting(pairs, "_name")
        level, longest = level + 1, (longest + 1) // 2
    result = finished[0]
    for more in finished[1:]:
        result = result.unionByName(more)
    return result


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same without white space.  The longest
    original text of a group stays; of equally long ones the smallest id stays
    (null ids last), and of repeated rows one.  Null texts count as empty, and all
    empty texts form one group.  An empty table gives an empty result.  Other
    columns of ``docs`` are ignored, whatever their names.
    """
    rows = text_identities(docs, id_col, text_col)
    order = F.struct((-F.col("_chars")).alias("a"), F.col("_id").isNull().alias("b"), F.col("_id").alias("c"), F.col("_row").alias("d"))
    groups = (
        rows.groupBy("_level", "_name")
        .agg(F.min(order).alias("_keep"), F.count("*").alias("group_size"))
        .checkpoint()  # so that both sides of the join are plain shuffles, whose hot groups Spark splits
    )
    return rows.join(groups, ["_level", "_name"]).select(
        F.col("_id").alias("doc_id"),
        F.col("_keep.c").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_keep.d")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
        F.col("_row"),
    )


def document_copies(spark, data_dir: str) -> DataFrame:
    """Exact copies among ``documents``, one row per document."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("_row")
