"""Replace personal data by made-up data of the same kind and look.

Every entity gets one keyed replacement throughout the corpus, so who is who stays
readable.  Digits become digits in the same layout, e-mail addresses keep their top
domain, card numbers stay valid, and names keep gender and script.  Replacements are
checked against each other and against all real entities; those that clash are drawn
anew until every entity has its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.llm.rows import numbered
from tagstream.llm.words import slices
from tagstream.sources.tables import read_table
from tagstream.workspace import ensure_checkpoint_dir

Entity = tuple[int, int, str, str]  # start, end, kind, canonical form

_EMAIL = re.compile(r"[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+")
_PHONE = re.compile(r"\+\d[\d ().-]{6,20}\d(?!\d)")
_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)")
_CARD = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,15}(?!\d)")
_DIGIT = re.compile(r"[0-9]")
#: Phone numbers as written within a country, and those that a word announces.
_NATIONAL = re.compile(
    r"(?<![\w.+-])(?!\d\d?[-./ ]\d\d?[-./ ]\d{4}(?!\d))"
    r"(?:\(\d{2,5}\)[ -]?\d[\d -]{4,10}\d|0\d{1,4}[ /-]\d[\d /.-]{3,11}\d|\d{3}[-. ]\d{3}[-. ]\d{4})(?![\w-])"
)
_CALLED = re.compile(r"(?i:\b(?:tel|telephone|phone|mobile|cell|fax|telefon|handy|tél|téléphone|teléfono|móvil|тел|телефон)\b)\.?[: ]{1,3}(\(?\d[\d ()./-]{4,16}\d)(?!\w)")
_IBAN = re.compile(r"(?<![^\W_])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![^\W_])")
#: United States, United Kingdom and Spain.
_IDENTITY = re.compile(
    r"(?<![\w-])(?:(?!000|666|9)\d{3}-\d{2}-\d{4}|[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z](?: ?\d{2}){3} ?[A-D]|[XYZ\d]\d{7}-?[A-Z])(?![\w-])"
)
_NUMBERED = re.compile(
    r"(?i:\b(?:passport|identity card|national id|social security|tax id|ssn|dni|nie|nif|steuer-?id|personalausweis|reisepass|passeport|pasaporte|паспорт|account|konto|compte|cuenta)"
    r"(?:nummer| number| no\.?| nr\.?)?)[:# ]{1,3}([A-Z]{0,3}\d(?:[ -]?[A-Z0-9]){4,17})(?!\w)"
)
#: Forms of address and the gender they tell.
TITLES = {
    "Mr": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Господин": "m", "Sir": "m", "Sr": "m",
    "Mrs": "f", "Ms": "f", "Frau": "f", "Madame": "f", "Señora": "f", "Госпожа": "f", "Miss": "f", "Mme": "f", "Mlle": "f", "Sra": "f", "Srta": "f",
    "Dr": "given", "Doctor": "given", "Prof": "given", "Professor": "given",
}
_CAPITAL = r"[^\W\d_a-zß-ÿа-я][^\W\d_]+"
_DEGREE = r"(?:Dr|Prof|Doctor|Professor)\b"
_NAMED = re.compile(rf"\b({'|'.join(TITLES)})\b\.?(?: {_DEGREE}\.?)* (?!{_DEGREE})({_CAPITAL}(?: {_CAPITAL})?)")
#: Names in a field of their own, and under a letter.
_FIELDS = ("name", "surname", "vorname", "nachname", "nom", "prénom", "nombre", "apellido", "имя", "фамилия")
_CLOSINGS = ("regards", "sincerely", "yours truly", "yours faithfully", "best wishes", "grüßen", "grüße", "cordialement", "saludos", "atentamente", "с уважением")
_FIELD = re.compile(
    rf"""(?m)(?:^|["',;({{])[ \t]*(?i:(?:(?:full|first|last|given|family)[ _-]?)?(?:{'|'.join(_FIELDS)}))["']?[ \t]*[:=][ \t]*["']?({_CAPITAL}(?: {_CAPITAL}){{0,2}})"""
)
_SIGNED = re.compile(
    rf"(?m)(?i:\b(?:{'|'.join(_CLOSINGS)})),?\s{{1,4}}({_CAPITAL}(?: {_CAPITAL}){{0,2}})[ \t]*$"
)
#: Consonants, vowels and the endings of male, female and family names, by script.
_SOUNDS = {
    "latin": ("bdfgklmnprstv", "aeiou", {"m": ["us", "ard", "on"], "f": ["a", "ine", "elle"], "given": ["is", "en", "ay"], "family": ["er", "man", "ley"]}),
    "cyrillic": ("бвгдклмнпрст", "аеиоу", {"m": ["ан", "ор", "ил"], "f": ["а", "ина", "ея"], "given": ["ис", "ен", "ай"], "family": ["ук", "енко", "ян"]}),
}


def _luhn(digits: str) -> int:
    """Check sum of a card number; 0 if it is valid."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _iban_rest(body: str) -> int:
    """Remainder of an account number, country first; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in body[4:] + body[:4])) % 97


def _ibans(text: str) -> Iterator[Entity]:
    for m in _IBAN.finditer(text):
        found = m[0]
        while " " in found and _iban_rest(found.replace(" ", "")) != 1:
            found = found.rpartition(" ")[0]  # a word in capitals may follow
        canon = found.replace(" ", "")
        if len(canon) >= 15 and _iban_rest(canon) == 1:
            yield m.start(), m.start() + len(found), "iban", canon


def find_entities(text: str) -> list[Entity]:
    """Personal data in a text, in order and without overlaps."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    if "+" in text:
        found += [(m.start(), m.end(), "phone", re.sub(r"\D", "", m[0])) for m in _PHONE.finditer(text)]
    found += [(m.start(), m.end(), "address", m[0]) for m in _ADDRESS.finditer(text) if all(int(n) < 256 for n in m[0].split("."))]
    found += [(m.start(), m.end(), "card", re.sub(r"\D", "", m[0])) for m in _CARD.finditer(text)]
    if _DIGIT.search(text):
        found += [(*m.span(g), "phone", re.sub(r"\D", "", m[g])) for p, g in ((_NATIONAL, 0), (_CALLED, 1)) for m in p.finditer(text)]
        found += _ibans(text)
        found += [(*m.span(g), "identity", re.sub(r"[ -]", "", m[g])) for p, g in ((_IDENTITY, 0), (_NUMBERED, 1)) for m in p.finditer(text)]
    names = {}
    small = text.lower()
    for pattern, cues in ((_FIELD, _FIELDS), (_SIGNED, _CLOSINGS)):
        for m in pattern.finditer(text) if any(c in small for c in cues) else ():
            *given, family = m[1].split(" ")
            names |= {g: "given" for g in given}
            names.setdefault(family, "family")
    for m in _NAMED.finditer(text):
        *given, family = m[2].split(" ")
        names |= {given[0]: TITLES[m[1]]} if given else {}
        names.setdefault(family, "family")
    if names:  # a name found once is the same person's wherever the text repeats it
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, names))})\b")
        found += [(m.start(), m.end(), names[m[0]], m[0].lower()) for m in again.finditer(text)]
    kept, end = [], 0
    for e in sorted(found, key=lambda e: (e[0], -e[1])):
        if e[0] >= end:
            kept.append(e)
            end = e[1]
    return kept


def draw(kind: str, canon: str, key: bytes, attempt: int) -> str:
    """Replacement for an entity, as a canonical form."""

    def numbers(what: str, tries: int) -> Iterator[int]:
        for block in range(10**6):
            yield from hashlib.blake2b(f"{kind}\0{what}\0{tries}\0{block}".encode(), key=key).digest()

    def like(part: str, stream: Iterator[int]) -> str:
        sounds = _SOUNDS["latin"]
        swap = lambda c: str(next(stream) % 10) if c.isdigit() else sounds[c in "aeiou"][next(stream) % len(sounds[c in "aeiou"])] if c.isalpha() else c
        return "".join(map(swap, part))

    stream = numbers(canon, attempt)
    if kind == "email":
        local, _, domain = canon.rpartition("@")
        host, _, top = domain.rpartition(".")
        return f"{like(local, stream)}@{like(host, numbers(domain, 0))}.{top}"  # one domain stays one domain
    if kind == "address":
        return ".".join(str(1 + next(stream) % 254) for _ in range(4))
    if kind == "phone":
        return canon[0] + like(canon[1:], stream)
    if kind == "card":
        body = like(canon[:-1], stream)
        return body + str((-_luhn(body + "0") + _luhn(canon)) % 10)
    if kind == "identity":
        return like(canon.lower(), stream).upper()
    if kind == "iban":
        body = like(canon[4:].lower(), stream).upper()
        return f"{canon[:2]}{98 - _iban_rest(canon[:2] + '00' + body):02}{body}"
    consonants, vowels, endings = _SOUNDS["cyrillic" if re.search("[а-яё]", canon) else "latin"]
    pick = lambda letters: letters[next(stream) % len(letters)]
    return "".join(pick(consonants) + pick(vowels) for _ in range(2 + attempt // 4)) + pick(consonants) + pick(endings[kind])


def dress(original: str, kind: str, canon: str) -> str:
    """Give a canonical replacement the layout and case of the text it replaces."""
    if kind in ("phone", "card"):
        digits = iter(canon)
        return re.sub(r"\d", lambda _: next(digits), original)
    if kind in ("iban", "identity"):
        signs = iter(canon)
        return re.sub(r"[^\W_]", lambda _: next(signs), original)
    if original.isupper():
        return canon.upper()
    return canon.capitalize() if original[:1].isupper() else canon


def choose_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """A distinct replacement for each distinct (kind, canon): adds column surrogate.

    Of entities that drew the same replacement one keeps it, and none keeps the form
    of a real entity.  The others draw again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("kind", "canon", "attempt")))
            yield batch.append_column("surrogate", pa.array([draw(k, c, key, n) for k, c, n in rows], pa.string()))

    ensure_checkpoint_dir(entities.sparkSession)
    known = entities.select("kind", "canon").distinct().checkpoint()
    real = known.select("kind", F.col("canon").alias("surrogate"), F.lit(True).alias("real"))
    table = known.withColumn("attempt", F.lit(0))
    while True:
        drawn = table.select("kind", "canon", "attempt").mapInArrow(run, "kind string, canon string, attempt int, surrogate string").checkpoint()
        # Who drew first keeps it, so settled entities never change.
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canon")).alias("first"))
        judged = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = F.col("real").isNotNull() | (F.col("first.canon") != F.col("canon"))
        table = judged.select("kind", "canon", F.when(clash, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"), "surrogate", clash.alias("clash")).checkpoint()
        if table.where("clash").isEmpty():
            return table.select("kind", "canon", "surrogate")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents with personal data replaced: doc_id, text, n_replaced.

    The same key gives the same replacements.  A null text stays null.  Rows with
    null or repeated ids are handled each for itself, an empty table gives an empty
    result, and other columns of ``docs`` are ignored.
    """
    rows = numbered(docs, F.col("doc_id").alias("_id"), F.col("text").alias("_text"))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found = [(r, k, c) for r, t in zip(batch.column("_row").to_pylist(), batch.column("_text").to_pylist()) if t for k, c in {e[2:] for e in find_entities(t)}]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["_row", "kind", "canon"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            texts, counts = [], []
            for text, own in zip(batch.column("_text").to_pylist(), batch.column("_own").to_pylist()):
                parts, end = [], 0
                if own:
                    chosen = {(e["kind"], e["canon"]): e["surrogate"] for e in own}
                    for start, stop, kind, canon in find_entities(text):
                        parts += [text[end:start], dress(text[start:stop], kind, chosen[kind, canon])]
                        end = stop
                texts.append("".join([*parts, text[end:]]) if parts else text)
                counts.append(len(parts) // 2)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], names=schema.names)

    ensure_checkpoint_dir(docs.sparkSession)
    found = rows.select("_row", "_text").mapInArrow(detect, "_row bigint, kind string, canon string").checkpoint()
    own = found.join(choose_surrogates(found, key), ["kind", "canon"]).groupBy("_row").agg(F.collect_list(F.struct("kind", "canon", "surrogate")).alias("_own"))
    fields = [("doc_id", docs.schema["doc_id"].dataType), ("text", T.StringType()), ("n_replaced", T.LongType())]
    schema = T.StructType([T.StructField(*f) for f in fields])
    return rows.join(own, "_row", "left").select("_id", "_text", "_own").mapInArrow(replace, schema)


def documents_with_surrogates(spark, data_dir: str) -> DataFrame:
    """``documents`` with personal data replaced under a fixed demonstration key."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), b"demonstration key")
