"""Projections, per-key counts, ordered limits, layout and set complement."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import utc_date


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (or all), drop ``drop``, then rename old -> new."""
    out = df.select(*keep) if keep else df
    out = out.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def with_date(df: DataFrame, ts: str = "ts", name: str = "date") -> DataFrame:
    """Add the UTC calendar date of ``ts``."""
    return df.withColumn(name, utc_date(ts))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns. Under ANSI mode a value that does not fit is an
    error rather than a wrapped number."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def count_rows(df: DataFrame, by: Sequence[str] = (), name: str = "count") -> DataFrame:
    """Row count overall or per key (partial aggregation happens map-side)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def count_present(df: DataFrame, by: Sequence[str], col: str, name: str = "present") -> DataFrame:
    """Non-null, non-NaN values of ``col`` per key."""
    return df.groupBy(*by).agg(F.count(present(col)).alias(name))


def present(col: str | Column) -> Column:
    """``col`` where it is neither NULL nor NaN, else NULL (for counting)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def take_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows in the given order. Spark plans this as a per-partition
    top-n followed by a merge of n rows per partition, never a full sort."""
    return df.orderBy(*order_by).limit(n)


def cluster_rows(df: DataFrame, n: int, by: Sequence[str], sort_by: Sequence[Column | str]) -> DataFrame:
    """Hash-partition into ``n`` partitions by ``by`` and sort each partition by
    ``sort_by`` alone, so keys sharing a partition interleave in time order."""
    return df.repartition(n, *by).sortWithinPartitions(*sort_by)


def complement(df: DataFrame, subset: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``subset`` (left anti join)."""
    return df.join(subset.select(*key).distinct(), on=list(key), how="left_anti")
