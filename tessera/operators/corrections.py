"""Resolving corrections: the current record per key is the one recorded last.

The choice is a ``max`` over (recorded_at, id), which is associative and
commutative, so it combines map-side, and merging batches in any split or order
gives the same result. Merging into a stored table rewrites only the partitions
the new batch touches (dynamic partition overwrite), through a staging table so
a table is never overwritten while it is being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_name


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (later wins, ties
    by the next order column), carrying ``values``."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in dict.fromkeys([*order, *values])])


def merge_latest(spark: SparkSession, target: str, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str], values: Sequence[str], partition_by: str,
                 columns: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into table ``target`` keeping the latest row per key.

    The target is partitioned by ``partition_by``; only partitions present in the
    batch are read, merged and rewritten. Re-merging a batch changes nothing.
    """
    current = latest_per_key(updates, keys, order, values).select(*columns)
    if not spark.catalog.tableExists(target):
        current.write.format("parquet").partitionBy(partition_by).saveAsTable(target)
        return spark.table(target)
    touched = current.select(partition_by).distinct()
    existing = spark.table(target).join(touched, partition_by, "left_semi")
    merged = latest_per_key(existing.unionByName(current), keys, order, values).select(*columns)
    db = target.split(".")[0] + "." if "." in target else ""
    staging = f"{db}{fresh_name('staging')}"
    merged.write.format("parquet").saveAsTable(staging)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.table(staging).select(*spark.table(target).columns).write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return spark.table(target)
