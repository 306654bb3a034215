"""Running totals inside groups of any size.

A window over a whole group would put a hot group into one task. Here the order
key is a uniform 32-bit hash, so its ranges are even: each group is cut into hash
ranges, the ranges' totals are added up (a few thousand numbers a group), and a
window runs only inside each range. Nothing depends on how rows were partitioned,
so a lost executor's share can be computed again with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 32


def hash_key(seed: int, *cols: Column | str) -> Column:
    """A uniform 32-bit key of the given columns."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def with_total_before(df: DataFrame, group: str, key: str, ties: Sequence[str], value: str,
                      name: str, range_bits: int = 12) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows before this one in
    order of (``key``, ``ties``). ``key`` comes from :func:`hash_key`; ``group`` must
    not be null. Rows equal in key and ties follow each other in any order."""
    cut = df.withColumn("_range", F.shiftright(F.col(key), HASH_BITS - range_bits))
    totals = cut.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(group, "_range").orderBy(key, *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(starts, [group, "_range"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_range", "_start"))
