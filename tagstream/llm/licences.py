"""Licences of files, from their own notices or from the nearest folder above.

Notices, headers and whole licence texts are compared with known wordings by the cosine
of TF-IDF vectors.  A file without any inherits from the licence file in its own folder or
the nearest above.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tagstream.llm.wordings import WORDINGS
from tagstream.workspace import ensure_checkpoint_dir

NOTICE = r"(?i)licen[cs]e|copyright|permission is hereby granted|redistribution and use"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
LEAST_COSINE = 0.6
#: From here on a part is taken for the wording itself, and longer ones tell more.
SAME_WORDING = 0.85
#: Characters of a paragraph or text beyond which it is no wording, only its parts may be.
LONGEST = 2 * max(len(text) for _, text in WORDINGS)
#: Lines without a letter or digit, comment signs or not, part paragraphs.
_BETWEEN = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
_TERMS = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


class Wordings:
    """The known wordings as unit vectors, by term."""

    def __init__(self) -> None:
        texts = [Counter(_TERMS.findall(text.lower())) for _, text in WORDINGS]
        uses = Counter(t for terms in texts for t in terms)
        self.rare = math.log(1 + len(texts)) + 1
        self.weight = {t: self.rare - math.log(1 + n) for t, n in uses.items()}
        self.vectors = {t: np.zeros(len(texts)) for t in uses}
        for i, terms in enumerate(texts):
            size = math.hypot(*(n * self.weight[t] for t, n in terms.items()))
            for t, n in terms.items():
                self.vectors[t][i] = n * self.weight[t] / size

    def closest(self, text: str) -> tuple[float, str]:
        """Cosine and licence of the wording closest to ``text``."""
        square, cosines = 0.0, np.zeros(len(WORDINGS))
        for term, n in Counter(_TERMS.findall(text.lower())).items():
            value = n * self.weight.get(term, self.rare)
            square += value * value
            if term in self.vectors:
                cosines += value * self.vectors[term]
        best = int(np.argmax(cosines))
        return float(cosines[best]) / math.sqrt(square or 1.0), WORDINGS[best][0]

    def licence(self, parts: list[str]) -> tuple[str | None, float | None]:
        """Licence and cosine of the longest part that has a known wording, or else of the closest part."""
        best = (0.0, None)
        for part in sorted(set(parts), key=lambda p: (-len(p), p)):
            found = self.closest(part)
            if found[0] >= SAME_WORDING:
                return found[1], found[0]
            best = max(best, found, key=lambda f: f[0])
        return (best[1], best[0]) if best[0] >= LEAST_COSINE else (None, None)


def own_licences(files: DataFrame) -> DataFrame:
    """Licence that each file states itself: doc_id, path, licence and score, null if none."""
    lines, paragraphs = F.split("text", "\n"), F.filter(F.split("text", _BETWEEN), lambda p: F.length(p) <= LONGEST)
    whole = F.when(F.length("text") <= LONGEST, F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = F.filter(F.concat(lines, paragraphs, whole), lambda part: part.rlike(NOTICE))
    rows = files.select("doc_id", "path", F.when(F.col("text").rlike(NOTICE), parts).alias("parts"))
    schema = T.StructType([*files.select("doc_id", "path").schema, T.StructField("licence", T.StringType()), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wordings = Wordings()
        for batch in batches:
            found = [wordings.licence(parts.as_py() or []) for parts in batch.column("parts")]
            columns = [pa.array(column, arrow.field(name).type) for name, column in (("licence", [f[0] for f in found]), ("score", [f[1] for f in found]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("path"), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def file_licences(files: DataFrame) -> DataFrame:
    """Licence of each file: doc_id, path, licence, score and inherited_from.

    ``files`` has columns doc_id, path and text.  inherited_from is the folder whose
    licence file applies, null for a file's own notice.  licence is null where neither
    is known.  Null texts count as empty, and a null path has no folder.  Null and repeated
    ids are files of their own.  If a folder has several licence files, the closest match
    counts.  An empty table gives an empty result, and other columns are ignored.
    """
    ensure_checkpoint_dir(files.sparkSession)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    own = own_licences(files).withColumn("_folder", folder).checkpoint()

    name = F.regexp_extract("path", r"([^/]*)$", 1)
    granted = own.where(name.rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy(F.col("_folder").alias("_above")).agg(F.max(F.struct("score", "licence")).alias("_grant"))
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        own.where("licence is null").select("_folder").distinct()
        .select("_folder", F.explode(F.array_distinct(above)).alias("_above"))
        .join(granted, "_above")
        .groupBy("_folder").agg(F.max(F.struct(F.length("_above").alias("n"), "_above", "_grant")).alias("_near"))
        .checkpoint()
    )
    inherits = F.col("licence").isNull()
    return own.join(nearest, "_folder", "left").select(
        "doc_id",
        "path",
        F.coalesce("licence", "_near._grant.licence").alias("licence"),
        F.coalesce("score", "_near._grant.score").alias("score"),
        F.when(inherits, F.col("_near._above")).alias("inherited_from"),
    )
