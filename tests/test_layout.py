"""Layout checks: bucket spec and codec, per-day directories with time-sorted
files, idempotent reruns, catalog description."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tessera.plans import readings as R
from tessera.session import fresh_database
from tessera.sources.catalog import bucket_spec


def _location(spark, table: str) -> str:
    loc = bucket_spec(spark, table)["Location"]
    return loc[len("file:"):] if loc.startswith("file:") else loc


def test_bucketed_table_description_and_codec(spark, sf001):
    R.save_readings_bucketed(spark, sf001)
    spec = None
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            if t.name == "readings_bucketed":
                spec = bucket_spec(spark, f"{db.name}.{t.name}")
                where = _location(spark, f"{db.name}.{t.name}")
    assert spec and spec["Num Buckets"] == "10" and "series_id" in spec["Bucket Columns"] and "ts" in spec["Sort Columns"]
    files = glob.glob(os.path.join(where, "*.orc"))
    assert files and all(".zlib." in os.path.basename(f) for f in files)


def test_bucket_files_sorted_by_ts(spark, sf001):
    R.save_readings_bucketed(spark, sf001)
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            if t.name == "readings_bucketed":
                where = _location(spark, f"{db.name}.{t.name}")
    for f in glob.glob(os.path.join(where, "*.orc"))[:5]:
        ts = [r.ts for r in spark.read.orc(f).select("ts").collect()]
        timed = [x for x in ts if x is not None]
        assert timed == sorted(timed)


def test_partitioned_days_sorted_and_null_partition(spark, sf001):
    df = R.save_readings_partitioned(spark, sf001)
    assert df.columns[-1] == "date"
    where = None
    for db in spark.catalog.listDatabases():
        for t in spark.catalog.listTables(db.name):
            if t.name == "readings_by_day":
                where = _location(spark, f"{db.name}.{t.name}")
    dirs = sorted(os.path.basename(p) for p in glob.glob(os.path.join(where, "date=*")))
    assert "date=2026-04-01" in dirs and "date=__HIVE_DEFAULT_PARTITION__" in dirs
    for f in glob.glob(os.path.join(where, "date=2026-04-01", "*.orc")):
        ts = [r.ts for r in spark.read.orc(f).select("ts").collect()]
        assert ts == sorted(ts)


def test_ingest_rerun_does_not_double(spark, sf001):
    from tessera.session import fresh_database
    db = fresh_database(spark, "rerun")
    raw = spark.read.parquet(f"{sf001}/readings.parquet")
    first = R.ingest_into(raw, f"{db}.readings").count()
    again = R.ingest_into(raw, f"{db}.readings").count()
    assert first == again == raw.select("reading_id").distinct().count()
    assert R.ingest_into(raw, f"{db}.readings").where(F.isnan("value1")).count() == 0


def test_long_series_is_written_in_stretches_of_time(spark):
    """Readings made up for the test, all of one series."""
    rows = spark.range(4000).select(
        F.col("id").alias("reading_id"), F.lit(5).cast("long").alias("series_id"),
        F.timestamp_seconds(F.col("id") * 7919 % 4001).alias("ts"), F.timestamp_seconds("id").alias("received_at"),
        F.lit("temp").alias("sensor"), F.lit(1.0).alias("value1"), F.lit(2.0).alias("value2"), F.lit(3.0).alias("lat"),
        F.lit(4.0).alias("lon"), F.lit(None).cast("string").alias("note"))
    name = f"{fresh_database(spark, 'stretches')}.readings"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert R.ingest_into(rows.unionByName(rows), name).count() == 4000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(os.path.join(_location(spark, name), "*.orc")))
    assert len(files) == 8
    stored = [r.ts for f in files for r in spark.read.orc(f).select("ts").collect()]
    assert stored == sorted(stored)
