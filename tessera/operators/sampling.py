"""Keyed per-group thinning and per-row draws.

Group sizes are computed by an aggregate that is joined back, not by a window:
the aggregate combines map-side, so a key holding a third of the data costs no
more than any other, and the join's small side is broadcast by adaptive
execution once its real size is measured (a skewed sort-merge join is split
otherwise). The draw ``u`` is keyed on the row id, so copies of a row share it
and results do not depend on partitioning, order or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import keyed_uniform


def with_group_count(df: DataFrame, by: Sequence[str], col: str, name: str) -> DataFrame:
    """Put on every row the number of non-NULL ``col`` values in its group
    (0 for a group without any); NULL keys form their own group."""
    counts = df.groupBy(*by).agg(F.count(col).alias(name))
    left, right = df.alias("_rows"), counts.alias("_counts")
    cond = [F.col(f"_rows.{k}").eqNullSafe(F.col(f"_counts.{k}")) for k in by]
    return (left.join(right, cond, "left")
            .select("_rows.*", F.coalesce(F.col(f"_counts.{name}"), F.lit(0).cast("bigint")).alias(name)))


def draw_column(seed: int, key: str) -> Column:
    return keyed_uniform(seed, key)


def sample_rows(df: DataFrame, p: float, key: str, seed: int) -> DataFrame:
    """Keep each row iff u <= p; p >= 1 keeps every row."""
    if p >= 1:
        return df
    return df.where(keyed_uniform(seed, key) <= F.lit(float(p)))


def sample_rows_complement(df: DataFrame, p: float, key: str, seed: int) -> DataFrame:
    """The rows :func:`sample_rows` leaves out. Membership is a function of the
    key, so the complement is the negated test rather than an anti join."""
    if p >= 1:
        return df.limit(0)
    return df.where(keyed_uniform(seed, key) > F.lit(float(p)))


def keep_test(size: Column, u: Column, n: int) -> Column:
    """True iff the group has a timed row and u * size <= n (never NULL)."""
    return F.coalesce((size > 0) & (u * size <= F.lit(float(n))), F.lit(False))


def flag_per_group(df: DataFrame, by: Sequence[str], n: int, count_col: str, key: str,
                   seed: int, name: str = "kept", size_name: str = "_size") -> DataFrame:
    """Add a boolean: is the row kept by the per-group thinning to about ``n``?

    The group size counts non-NULL ``count_col`` values; a row is kept with
    probability n / size, so groups of at most n are kept whole and larger ones
    keep n on average (not at most n). Groups with size 0 keep nothing.
    """
    sized = with_group_count(df, by, count_col, size_name)
    flagged = sized.withColumn(name, keep_test(F.col(size_name), keyed_uniform(seed, key), n))
    return flagged.drop(size_name)


def sample_per_group(df: DataFrame, by: Sequence[str], n: int, count_col: str, key: str,
                     seed: int) -> DataFrame:
    """Rows kept by the per-group thinning (see :func:`flag_per_group`)."""
    sized = with_group_count(df, by, count_col, "_size")
    return sized.where(keep_test(F.col("_size"), keyed_uniform(seed, key), n)).drop("_size")


def thinning_sizes(df: DataFrame, by: str, targets: Sequence[int], count_col: str, key: str,
                   seed: int) -> DataFrame:
    """Kept-row counts per group for several target sizes from one pass.

    One aggregate gives the group size; a second, after the join, counts the
    kept rows for every target at once, so the data is read twice in total
    regardless of how many targets are compared.
    """
    sized = with_group_count(df, [by], count_col, "timed_rows").where(F.col("timed_rows") > 0)
    u = keyed_uniform(seed, key)
    per_target = [F.count(F.when(u * F.col("timed_rows") <= F.lit(float(n)), 1)).alias(f"k{n}")
                  for n in targets]
    agg = sized.groupBy(by).agg(F.first("timed_rows").alias("timed_rows"), *per_target)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(int(n)).alias("n"), F.col(f"k{n}").alias("kept")) for n in targets
    ])).alias("t")
    return agg.select(stacked, by, "timed_rows").select(
        F.col("t.n").alias("n"), by, "timed_rows", F.col("t.kept").alias("kept"))
