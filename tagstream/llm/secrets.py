"""Secrets in source code, configuration and prose.

Three patterns find the usual suspects.  On top of them, assignments of source and
configuration syntax are read as pairs of a name and a literal.  A name assigned to
another name passes its literal on, and a literal counts as secret when a name that
ends up holding it is sensitive and the literal looks random enough for that name.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagstream.llm.words import slices
from tagstream.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# An operator and what it assigns: a quoted literal of any length, or a bare word.
_OPERATOR = re.compile(r"(?::=|=>|[:=])\s*+")
_LITERAL = re.compile(
    r'''"""(.+?)"""|\'{3}(.+?)\'{3}|"((?:[^"\\]|\\.)++)"|'((?:[^'\\]|\\.)++)'|([^\s"',;(){}<>]+)''', re.DOTALL
)
_NAME = re.compile(r"""([A-Za-z_][\w.-]*)["'\]]?\Z""", re.ASCII)
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]{0,99})>([^<>\s]+)</\1>", re.ASCII)
#: How much each part of a name tells that its value is a secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "private": 0.5, "key": 0.5, "access": 0.3, "api": 0.3, "signing": 0.4,
}
LITERAL_SCORE = 0.6
_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]+-----")
_PRIVATE_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----")


def name_score(name: str) -> float:
    """Sensitivity of a name, from its parts: db_password, dbPassword and DB-PASSWORD alike."""
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    return min(1.0, sum(NAME_WEIGHTS.get(p.lower(), 0) for p in parts))


def randomness(literal: str) -> float:
    """0 for plain words and repeated characters, 1 for long random strings and PEM blocks."""
    if _PEM.search(literal):
        return 1.0
    if len(literal) < 6 or " " in literal:
        return 0.0
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    mixed = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (1.0 if mixed > 1 else 0.5)


def _named_literals(text: str) -> list[tuple[int, int]]:
    """Literals that a sensitive name holds, directly or by way of other names."""
    holds: dict[str, tuple[int, int]] = {}
    found = set()
    pairs = []
    done = 0
    for m in _OPERATOR.finditer(text):
        literal = _LITERAL.match(text, m.end()) if m.start() >= done else None
        if not literal:
            continue
        # A literal over several lines may be a stray quote, so assignments inside it count too.
        done = m.end() if "\n" in literal[0] else literal.end()
        end = m.start()
        while end and text[end - 1].isspace():
            end -= 1
        name = _NAME.search(text, max(0, end - 100), end)
        if name:
            group = literal.lastindex
            pairs.append((end, name[1], literal.span(group), group == 5))
    if "</" in text:
        pairs += [(m.start(), m[1], m.span(2), False) for m in _ELEMENT.finditer(text)]
    for _, name, (start, end), bare in sorted(pairs):
        value = text[start:end]
        span = holds.get(value, (start, end)) if bare else (start, end)
        holds[name] = span
        score = name_score(name)
        if _PRIVATE_PEM.match(text[span[0] : span[1]].lstrip()) or score >= LITERAL_SCORE and score * randomness(text[slice(*span)]) >= LITERAL_SCORE:
            found.add(span)
    return sorted(found)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) in order; positions are code points, null has none."""
    text = text or ""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        spans += [(a, 3, b) for a, b in _named_literals(text)]
    return sorted(spans)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each row: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists all finds as kind:start:end; base_sha256 is the digest of those of
    the three patterns.  A null or empty text has none.  An empty table gives an empty
    result, and other columns of ``docs`` are ignored.
    """
    counts = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:3]]
    texts = [T.StructField(c, T.StringType()) for c in ("base_sha256", "spans")]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *counts, *texts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py())
                base = [s for s in spans if s[1] < 3]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                rows.append((*(sum(s[1] == k for s in base) for k in range(3)), digest, _joined(spans)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every one of ``documents``."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
