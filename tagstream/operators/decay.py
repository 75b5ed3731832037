"""Scores that fade: each use counts half after every half-life.

Fading all scores at every moment would rewrite all of them.  Instead a use gets a weight
that grows with its time and never changes; only the common scale moves on.  As such
weights would outgrow any number, time is cut into eras of 500 half-lives.  A use counts
in its own era and, by then next to nothing, in the one after it, so the newest era of a
token holds its whole score.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.operators.counts import top_k

_ERA = 500


def _micros(half_life: timedelta) -> int:
    return half_life // timedelta(microseconds=1)


def era_weights(uses: DataFrame, half_life: timedelta) -> DataFrame:
    """Sums of weights of ``uses`` (ts, token): token, era, weight, newest.

    Sums only grow, so they can be kept in streaming state in update mode.  The null
    token has no weight; its ``newest`` is the greatest time of its rows in microseconds.
    """
    half, era = _micros(half_life), _ERA * _micros(half_life)
    time = F.unix_micros("ts")
    since = F.pmod(time, F.lit(era))

    def entry(number: Column, weight: Column) -> Column:
        return F.struct(number.cast("bigint").alias("era"), weight.alias("weight"))

    own = F.floor((time - since) / era)
    eras = F.when(F.col("token").isNull(), F.array(entry(F.lit(0), F.lit(0.0)))).otherwise(
        F.array(entry(own, F.pow(F.lit(2.0), since / half)), entry(own + 1, F.pow(F.lit(2.0), (since - era) / half)))
    )
    return (
        uses.where(F.col("ts").isNotNull())
        .select("token", time.alias("time"), F.explode(eras).alias("use"))
        .groupBy("token", F.col("use.era").alias("era"))
        .agg(F.sum("use.weight").alias("weight"), F.max("time").alias("newest"))
    )


def fading_top_k(weights: DataFrame, now: int, half_life: timedelta, k: int) -> DataFrame:
    """The k highest scores at ``now`` (microseconds): rank, token, era, weight, score.

    Of several rows of a token the newest counts.  Scores closer than about one part in
    10^9 are tied and go by token.
    """
    newest = weights.groupBy("token").agg(F.max(F.struct("era", "weight")).alias("sum")).select("token", "sum.*")
    # The logarithm of the score, as scores of long-forgotten tokens are too small for a number.
    level = F.log2("weight") + (F.col("era") * (_ERA * _micros(half_life)) - now) / _micros(half_life)
    ranked = newest.select("token", "era", "weight", F.pow(F.lit(2.0), level).alias("score"), F.round(level, 9).alias("level"))
    return top_k(ranked, k, "level").drop("level")
