"""Exact medians of groups of any size, and values far from what their group reports.

A median needs the middle of a group's values, not the group: all values are sorted over the
cluster by group and value, and the middle places are looked up. So a series with a large
share of all readings is sorted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.features import missing
from tessera.operators.ranking import with_position

#: Makes the median distance of normally distributed values comparable to their standard deviation.
NORMAL_SHARE = 0.6745


def group_medians(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """One row per group: the middle value, or the mean of the two middle ones.

    NULL and NaN count as missing; groups with nothing else are left out."""
    placed = with_position(df.where(~missing(value)).select(group, F.col(value).alias("_value")), [group, "_value"])
    last = F.max("position")
    first = F.min("position")
    middles = placed.groupBy(group).agg(F.array_distinct(F.array(F.floor((first + last) / 2), F.ceil((first + last) / 2)))
                                        .alias("position")).withColumn("position", F.explode("position"))
    return (middles.join(placed.select("position", "_value"), "position")
            .groupBy(group).agg(F.avg("_value").alias(name)))


def far_values(df: DataFrame, group: str, value: str, limit: float = 3.5) -> DataFrame:
    """The rows whose value lies far from its group's median, with ``typical`` and ``spread``.

    ``typical`` is the median, ``spread`` the median distance from it. A value is far if
    ``0.6745 * distance > limit * spread``; with no spread, every value but the typical one is."""
    known = df.where(~missing(value)).join(group_medians(df, group, value, "typical"), group)
    distance = known.withColumn("_distance", F.abs(F.col(value) - F.col("typical")))
    spread = group_medians(distance, group, "_distance", "spread")
    return (distance.join(spread, group).where(F.lit(NORMAL_SHARE) * F.col("_distance") > F.lit(limit) * F.col("spread"))
            .select(*df.columns, "typical", "spread"))
