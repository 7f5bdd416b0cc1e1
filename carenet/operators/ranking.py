"""Ranking operators: extremes per group, top-k per group, single winners.

They run on already aggregated rows (one per group and member), so a window
partitioned by the group holds one row per member, not per raw record.  The
extremes are found with grouped ``max``/``min`` joined back instead of a
sorted window, which keeps each step a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_extremes(df: DataFrame, group: list[str], measure: str,
                  most: str = "is_most", least: str = "is_least") -> DataFrame:
    """Rows whose ``measure`` equals the group's maximum or minimum, ties kept.

    Adds boolean columns ``most`` and ``least``; a row can carry both.
    """
    bounds = df.groupBy(*group).agg(F.max(measure).alias("_max"), F.min(measure).alias("_min"))
    joined = df.join(bounds, group, "inner")
    return (joined
            .withColumn(most, F.col(measure) == F.col("_max"))
            .withColumn(least, F.col(measure) == F.col("_min"))
            .where(F.col(most) | F.col(least))
            .drop("_max", "_min"))


def keep_max(df: DataFrame, group: list[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals their group's maximum (ties kept)."""
    if not group:
        top = df.agg(F.max(measure).alias("_max"))
        return df.join(top, F.col(measure) == F.col("_max"), "inner").drop("_max")
    bounds = df.groupBy(*group).agg(F.max(measure).alias("_max"))
    return (df.join(bounds, group, "inner")
              .where(F.col(measure) == F.col("_max")).drop("_max"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int,
                dense: bool, name: str = "rank") -> DataFrame:
    """Rank rows within each group and keep ranks ``<= k``.

    ``rank`` (gaps after ties) or ``dense_rank``; written as ``<= k`` so Spark
    plans a per-group limit before the window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= k)


def pick_one(df: DataFrame, group: list[str], order: list[Column],
             fields: list[str]) -> DataFrame:
    """One row per group: the first by ``order`` (a total order with tie-breakers).

    Uses ``min_by`` over a struct of the sort keys, an aggregate with partial
    combination, so a hot group is reduced map-side.
    """
    sort_key = F.struct(*order)
    packed = F.struct(*[F.col(c) for c in fields])
    return (df.groupBy(*group)
              .agg(F.min_by(packed, sort_key).alias("_pick"))
              .select(*group, *[F.col("_pick")[c].alias(c) for c in fields]))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by a total order (Spark plans a top-k, no full sort)."""
    return df.orderBy(*order).limit(k)
