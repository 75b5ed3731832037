"""Tweet JSON: parsing, usability rules and the entities the participation jobs use.

A status is usable when ``user.screen_name`` is a string, ``entities.hashtags``
and ``entities.user_mentions`` are arrays, every hashtag element has a text
(a number counts as its digits), every mention element a screen name, and
there is at least one hashtag.  One missing piece drops the whole status.

Hashtags are '#' + text in document order with repeats; the participation
jobs then drop every hashtag holding a non-ASCII character.  People are
'@' + each mentioned screen name, followed by the bare author, so 'bob' and
'@bob' are different people and only the author lacks an '@'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import is_ascii
from tagstream.sources.feed import utf8_payload

# Only the fields the jobs read are declared, so the parser skips the rest.
TWEET_SCHEMA = (
    "id bigint, "
    "user struct<screen_name: variant>, "
    "entities struct<hashtags: array<struct<text: string>>, "
    "user_mentions: array<struct<screen_name: string>>>, "
    "_corrupt_record string"
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def parse_tweets(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), schema: str = TWEET_SCHEMA) -> DataFrame:
    """Decode and parse every record once, reading the fields that ``schema`` names.

    Output: the envelope columns in ``keep``, ``ts``, ``value_is_null``,
    ``payload`` (NULL unless valid UTF-8) and ``j``, the parsed struct.  The
    parse sits behind a generator so the optimiser cannot copy ``from_json``
    into each filter that reads one of its fields.
    """
    decoded = df.select(
        *keep,
        F.col("timestamp").alias("ts"),
        F.col("value").isNull().alias("value_is_null"),
        utf8_payload("value").alias("payload"),
    )
    # The parser stops after the first value, so text after it would pass
    # unnoticed.  As the only element of a list, the value must be all there is.
    listed = F.concat(F.lit("["), "payload", F.lit("]"))
    values = F.from_json(listed, f"array<struct<{schema}>>", JSON_OPTIONS)
    parsed = F.transform(F.array(values), lambda v: F.when(F.size(v) == 1, v[0]))
    return decoded.select(
        *keep,
        "ts",
        "value_is_null",
        "payload",
        F.explode(parsed).alias("j"),
    )


def author(j: str = "j") -> Column:
    """The screen name, or NULL if it is a number or anything else but text."""
    name = F.col(f"{j}.user.screen_name")
    return F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string"))


def _hashtag_elems(j: str = "j") -> Column:
    return F.col(f"{j}.entities.hashtags")


def _mention_elems(j: str = "j") -> Column:
    return F.col(f"{j}.entities.user_mentions")


def mentions_complete(j: str = "j") -> Column:
    """``user_mentions`` is an array and every element names someone."""
    m = _mention_elems(j)
    return m.isNotNull() & F.forall(m, lambda e: e["screen_name"].isNotNull())


def hashtags_complete(j: str = "j") -> Column:
    """``hashtags`` is an array and every element has a text."""
    h = _hashtag_elems(j)
    return h.isNotNull() & F.forall(h, lambda e: e["text"].isNotNull())


def fields_complete(j: str = "j") -> Column:
    return author(j).isNotNull() & hashtags_complete(j) & mentions_complete(j)


def usable(j: str = "j") -> Column:
    """The status passes every rule of the participation jobs."""
    return F.coalesce(fields_complete(j) & (F.size(_hashtag_elems(j)) > 0), F.lit(False))


def all_hashtags(j: str = "j") -> Column:
    """'#' + text of each hashtag element, in order, repeats kept."""
    return F.transform(_hashtag_elems(j), lambda e: F.concat(F.lit("#"), e["text"]))


def ascii_hashtags(j: str = "j") -> Column:
    """``all_hashtags`` minus any hashtag with a non-ASCII character."""
    return F.filter(all_hashtags(j), is_ascii)


def mentions(j: str = "j") -> Column:
    """'@' + screen name of each mention element, in order."""
    return F.transform(_mention_elems(j), lambda e: F.concat(F.lit("@"), e["screen_name"]))


def people(j: str = "j") -> Column:
    """Mentions with '@', then the bare author."""
    return F.concat(mentions(j), F.array(author(j)))


def not_one_object(payload: str = "payload", j: str = "j") -> Column:
    """The text is not a single JSON object (truncated, garbage or a scalar).

    The parser also flags records whose fields have unexpected types; those are
    valid JSON, which a second, key-only look tells apart.
    """
    return F.col(j).isNull() | (
        F.col(f"{j}._corrupt_record").isNotNull()
        & F.json_object_keys(F.col(payload)).isNull()
    )


def reject_reason(payload: str = "payload", j: str = "j") -> Column:
    """First rule a record breaks, or NULL for a usable status."""
    return (
        F.when(F.col("value_is_null"), F.lit("null_value"))
        .when(F.col(payload).isNull() | not_one_object(payload, j), F.lit("not_json"))
        .when(~F.coalesce(fields_complete(j), F.lit(False)), F.lit("missing_field"))
        .when(F.size(_hashtag_elems(j)) == 0, F.lit("no_hashtags"))
    )


def usable_statuses(df: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Usable statuses as typed rows: ``keep`` columns, ts, author, people, hashtags.

    ``hashtags`` holds the ASCII hashtags (possibly empty); ``all_hashtags``
    holds every hashtag before that rule.
    """
    return (
        parse_tweets(df, keep)
        .where(usable())
        .select(
            *keep,
            "ts",
            author().alias("author"),
            people().alias("people"),
            ascii_hashtags().alias("hashtags"),
            all_hashtags().alias("all_hashtags"),
        )
    )
