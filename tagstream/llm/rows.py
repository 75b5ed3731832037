"""Row numbers that are the same in every job.

Ids may repeat or be null, so jobs tell documents apart by number.  Numbers counted
during a scan depend on how it is split, which follows the cores at hand.  A row's
file and its place there stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.workspace import new_run_dir

_PLACE_BITS = 40  # a number is the file's number and the row's place in the file


def _is_stored(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "LogicalRelation" and plan.relation().toString().lower() == "parquet"


def stored(df: DataFrame) -> DataFrame:
    """``df`` itself if it is a plain scan of Parquet files, otherwise written once and read back."""
    if _is_stored(df):
        return df
    path = new_run_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``df`` after a bigint column _row, a number of its own for each row.

    A stored table has the same numbers in every call; see ``stored`` for others.
    """
    if not _is_stored(df):
        df = stored(df.select(*columns))
        columns = ("*",)
    place = df.metadataColumn("_metadata")
    names = sorted(r[0] for r in df.select(place["file_path"]).distinct().collect())
    files = df.sparkSession.createDataFrame([(n, i << _PLACE_BITS) for i, n in enumerate(names)], "_file string, _base bigint")
    rows = df.select(place["file_path"].alias("_file"), place["row_index"].alias("_place"), *columns)
    return rows.join(F.broadcast(files), "_file").select((F.col("_base") + F.col("_place")).alias("_row"), *rows.columns[2:])
