"""Which records differ between two archives of a topic.

Both archives are summed up in digests of short offset ranges, and these in digests of
wider ones.  The widest are compared first, then only the parts of those that differ.
Contents are shuffled and compared in the last differing ranges alone, so two archives
that nearly agree cost little more than a scan of each.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.operators.links import _stored

#: Offsets in the shortest ranges, parts of each wider one, and levels of the tree.
LEAF = 64
PARTS = 64
LEVELS = 3

CONTENTS = ("key", "value", "timestamp", "timestampType")
_PLACE = ["topic", "partition"]
_DIGEST = ("rows", "first", "second")


def range_digests(records: DataFrame) -> DataFrame:
    """Rows and two 64-bit digests of every range: topic, partition, leaf, rows, first, second.

    They do not depend on the order of rows.  A null is told from a missing value by a flag.
    """
    fields = ["offset", *CONTENTS, *(F.col(c).isNull() for c in CONTENTS)]
    hashed = records.select(
        *_PLACE, F.floor(F.col("offset") / LEAF).alias("leaf"), F.xxhash64(*fields).alias("a"), F.xxhash64(F.lit(1), *fields).alias("b")
    )
    return hashed.groupBy(*_PLACE, "leaf").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor("a").alias("first"), F.bit_xor("b").alias("second")
    )


def _nodes(leaves: DataFrame, width: int, within: DataFrame | None) -> DataFrame:
    """Digests of ranges ``width`` leaves wide, of those that lie in the ranges ``within``."""
    if within is not None:
        leaves = leaves.withColumn("node", F.floor(F.col("leaf") / (width * PARTS))).join(within, [*_PLACE, "node"], "left_semi")
    return leaves.groupBy(*_PLACE, F.floor(F.col("leaf") / width).alias("node")).agg(
        F.sum("rows").alias("rows"), F.bit_xor("first").alias("first"), F.bit_xor("second").alias("second")
    )


def differing_ranges(original: DataFrame, copy: DataFrame, folder: str) -> DataFrame:
    """The shortest ranges in which the archives differ: topic, partition, node."""
    ours = _stored(range_digests(original), f"{folder}/original")
    theirs = _stored(range_digests(copy), f"{folder}/copy")
    found = None
    for level in reversed(range(LEVELS)):
        left, right = (_nodes(leaves, PARTS**level, found).alias(name) for leaves, name in ((ours, "l"), (theirs, "r")))
        same = reduce(and_, (F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in _DIGEST))
        found = _stored(left.join(right, [*_PLACE, "node"], "full").where(~same).select(*_PLACE, "node"), f"{folder}/level{level}")
    return found


def record_differences(original: DataFrame, copy: DataFrame, folder: str) -> DataFrame:
    """One row for each record that differs: topic, partition, offset, difference.

    ``difference`` is 'missing' if only ``original`` has the record, 'extra' if only
    ``copy`` has it, and 'changed' if both have it with other contents.  Rows that repeat
    a record are one.
    """
    ranges = differing_ranges(original, copy, folder)

    def near(records: DataFrame) -> DataFrame:
        placed = records.withColumn("node", F.floor(F.col("offset") / LEAF)).join(ranges, [*_PLACE, "node"], "left_semi")
        return placed.dropDuplicates([*_PLACE, "offset"]).select(*_PLACE, "offset", F.struct(*CONTENTS).alias("contents"))

    both = near(original).alias("l").join(near(copy).alias("r"), [*_PLACE, "offset"], "full")
    difference = (
        F.when(F.col("r.contents").isNull(), "missing")
        .when(F.col("l.contents").isNull(), "extra")
        .when(F.col("l.contents") != F.col("r.contents"), "changed")
    )
    compared = both.select(*_PLACE, "offset", difference.alias("difference"))
    return compared.where("difference is not null")
