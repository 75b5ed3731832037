"""Who takes part in each hashtag: uses, people and pairs from usable statuses.

A status contributes, per hashtag, its uses of that hashtag (repeats count)
and its people.  Uses are credited only when the author's name holds no '@',
which is what flagging the bare author among the people amounts to.

Rather than one row per hashtag use and person, the summary expands each
status to one row per distinct hashtag and person, crediting the status's uses
on its first person only; the sums and sets come out the same with fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _hashtag_uses(hashtags: Column) -> Column:
    """Array of (hashtag, uses) for each distinct hashtag of the array."""
    return F.transform(
        F.array_distinct(hashtags),
        lambda h: F.struct(
            h.alias("hashtag"),
            F.size(F.filter(hashtags, lambda x: x == h)).alias("uses"),
        ),
    )


def participation(statuses: DataFrame, keep: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Rows (keep..., author, hashtag, uses, credited, person).

    ``uses`` and ``credited`` (uses counted toward n: zero when the author
    holds an '@') are set on the first person of each status and hashtag and
    are zero on the others, so summing them gives per-hashtag totals.
    """
    per_tag = statuses.select(
        *keep,
        "author",
        "people",
        F.explode(_hashtag_uses(F.col("hashtags"))).alias("t"),
    )
    expanded = per_tag.select(
        *keep,
        "author",
        F.col("t.hashtag").alias("hashtag"),
        F.col("t.uses").alias("_uses"),
        F.posexplode("people").alias("_pos", "person"),
    )
    first = F.col("_pos") == 0
    return expanded.select(
        *keep,
        "author",
        "hashtag",
        F.when(first, F.col("_uses")).otherwise(0).cast("bigint").alias("uses"),
        F.when(first & ~F.col("author").contains("@"), F.col("_uses")).otherwise(0).cast("bigint").alias("credited"),
        "person",
    )


def hashtag_summary_aggs() -> list[Column]:
    """n (credited uses) and people (distinct, sorted by code point)."""
    return [
        F.sum("credited").cast("bigint").alias("n"),
        F.array_sort(F.collect_set("person")).alias("people"),
    ]


def person_pairs(statuses: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Long form: every hashtag occurrence times every person, flagging the author."""
    by_tag = statuses.select(*keep, "people", F.explode("hashtags").alias("hashtag"))
    return by_tag.select(
        *keep,
        "hashtag",
        F.explode("people").alias("person"),
    ).withColumn("is_author", ~F.col("person").contains("@"))


def hashtag_pairs(statuses: DataFrame) -> DataFrame:
    """Each unordered pair of distinct hashtags of a status, once: tag_a < tag_b.

    The pairs of a status come from its own sorted hashtag set, so the work
    per status is bounded by the square of its hashtag count.
    """
    tags = statuses.select(F.array_sort(F.array_distinct("hashtags")).alias("tags"))
    n = F.size("tags")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n - 1),
                lambda j: F.struct(
                    F.try_element_at("tags", i + 1).alias("tag_a"),
                    F.try_element_at("tags", j + 1).alias("tag_b"),
                ),
            ),
        )
    )
    return (
        tags.where(n >= 2)
        .select(F.explode(pairs).alias("p"))
        .select("p.tag_a", "p.tag_b")
    )
