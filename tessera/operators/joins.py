"""Joins that use table layout or an explicit algorithm.

* Bucketed tables on the join key are read bucket by bucket, so the sort-merge
  join needs no exchange on either side.
* Directory partitioning does not remove a join's shuffle, but filters on the
  partition column prune directories on both sides before anything is read.
* A strategy hint picks broadcast, sort-merge or shuffled hash; a broadcast is
  only used once the small side's row count is checked against a bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import present
from tessera.sources import catalog

STRATEGIES = ("broadcast", "merge", "shuffle_hash")
MAX_BROADCAST_ROWS = 5_000_000


def join_with_strategy(left: DataFrame, right: DataFrame, on: Sequence[str], how: str,
                       strategy: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Equi-join with the named algorithm. A broadcast side of more than
    ``max_broadcast_rows`` rows is an error; without a hint, Spark chooses by size."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}")
    if strategy == "broadcast":
        rows = right.count()
        if rows > max_broadcast_rows:
            raise ValueError(f"{rows} rows are too many to broadcast (at most {max_broadcast_rows})")
    return left.join(right.hint(strategy), on=list(on), how=how)


def join_bucketed(rows: DataFrame, rows_table: str, stats_table: str, buckets: int,
                  key: str = "series_id", ts: str = "ts") -> DataFrame:
    """Store ``rows`` and per-key statistics (rows, first and last ``ts``) in
    ``buckets`` buckets on ``key`` and join them without an exchange."""
    spark = rows.sparkSession
    catalog.save_bucketed(rows, rows_table, buckets, [key], [ts], fmt="parquet", compression=None)
    stored = spark.table(rows_table)
    stats = stored.groupBy(key).agg(F.count(F.lit(1)).alias("series_rows"),
                                    F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    catalog.save_bucketed(stats, stats_table, buckets, [key], fmt="parquet", compression=None)
    left, right = spark.table(rows_table), spark.table(stats_table)
    joined = left.join(right.hint("merge"), key, "inner")
    return joined.select("reading_id", key, ts, "series_rows", "first_ts", "last_ts")


def join_partitioned_days(rows: DataFrame, rows_table: str, daily_table: str, start: str, end: str,
                          day: str = "date", value: str = "value1") -> DataFrame:
    """Store rows and a daily summary (rows, mean of present ``value``), both
    partitioned by ``day``, then join only the days in [start, end]."""
    spark = rows.sparkSession
    catalog.save_partitioned(rows, rows_table, [day], ["reading_id"], fmt="parquet", compression=None)
    stored = spark.table(rows_table)
    daily = (stored.where(F.col(day).isNotNull()).groupBy(day)
             .agg(F.count(F.lit(1)).alias("day_rows"), F.avg(present(value)).alias("day_mean")))
    catalog.save_partitioned(daily, daily_table, [day], fmt="parquet", compression=None)
    window = F.col(day).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    left = spark.table(rows_table).where(window)
    right = spark.table(daily_table).where(window)
    return left.join(right, day, "inner").select("reading_id", day, value, "day_rows", "day_mean")


def cluster_by(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """SQL ``CLUSTER BY``: hash-partition into ``n`` partitions on ``keys`` and
    sort each partition by them."""
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def join_clustered(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Sort-merge join of two inputs already clustered the same way on ``on``;
    the planner reuses their partitioning, so the join adds no exchange."""
    return left.join(right.hint("merge"), on=list(on), how=how)
