"""Readings jobs against their SQL statements, plus layout and law checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import readings as R
from tests.oracle import assert_same, duck

CASES = [
    (R.thin_series_sample, R.THIN_SERIES_SAMPLE_SQL),
    (R.thin_series_counts, R.THIN_SERIES_COUNTS_SQL),
    (R.thin_series_sizes, R.THIN_SERIES_SIZES_SQL),
    (R.flag_series_sample, R.FLAG_SERIES_SAMPLE_SQL),
    (R.with_series_count, R.WITH_SERIES_COUNT_SQL),
    (R.series_row_counts, R.SERIES_ROW_COUNTS_SQL),
    (R.series_value_presence, R.SERIES_VALUE_PRESENCE_SQL),
    (R.last_readings, R.LAST_READINGS_SQL),
    (R.late_arrivals, R.LATE_ARRIVALS_SQL),
    (R.sample_readings_fraction, R.SAMPLE_READINGS_FRACTION_SQL),
    (R.readings_complement, R.READINGS_COMPLEMENT_SQL),
    (R.cluster_readings_by_series, R.CLUSTER_READINGS_BY_SERIES_SQL),
    (R.project_readings, R.PROJECT_READINGS_SQL),
    (R.readings_with_date, R.READINGS_WITH_DATE_SQL),
    (R.cast_readings, R.CAST_READINGS_SQL),
    (R.save_readings_bucketed, R.SAVE_READINGS_BUCKETED_SQL),
    (R.save_readings_partitioned, R.SAVE_READINGS_PARTITIONED_SQL),
    (R.join_bucketed_readings, R.JOIN_BUCKETED_READINGS_SQL),
    (R.join_partitioned_readings, R.JOIN_PARTITIONED_READINGS_SQL),
    (R.join_clustered_readings, R.JOIN_CLUSTERED_READINGS_SQL),
    (R.join_series_summary_strategies, R.JOIN_SERIES_SUMMARY_STRATEGIES_SQL),
    (R.ingest_readings, R.INGEST_READINGS_SQL),
    (R.series_daily_values, R.SERIES_DAILY_VALUES_SQL),
    (R.quarantine_outliers, R.QUARANTINE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_thinning_keeps_small_groups_whole_and_drops_untimed(spark):
    rows = [(i, 1, "2026-03-01 00:00:00", 1.0) for i in range(3)]
    rows += [(10 + i, 2, None, 1.0) for i in range(4)]
    rows += [(20 + i, 3, "2026-03-01 00:00:00" if i else None, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "reading_id long, series_id long, ts string, value1 double") \
        .withColumn("ts", F.col("ts").cast("timestamp"))
    from tessera.operators.sampling import sample_per_group, flag_per_group
    kept = sample_per_group(df, ["series_id"], 10, "ts", "reading_id", 3)
    assert sorted(r.reading_id for r in kept.collect()) == [0, 1, 2, 20, 21, 22, 23, 24]
    flags = {r.reading_id: r.kept for r in flag_per_group(df, ["series_id"], 10, "ts", "reading_id", 3).collect()}
    assert flags[10] is False and flags[0] is True and flags[20] is True


def test_sample_independent_of_partitioning(spark, sf001):
    a = R.thin_series_sample(spark, sf001).select("reading_id", "series_id")
    b = R.thin_series_sample(spark, sf001).repartition(3).select("reading_id", "series_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_bucketed_join_has_no_exchange(spark, sf001):
    plan = R.join_bucketed_readings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_strategies_use_named_algorithms(spark, sf001):
    from tessera.operators.joins import join_with_strategy
    r = spark.read.parquet(f"{sf001}/readings.parquet").select("reading_id", "series_id")
    s = r.groupBy("series_id").count()
    names = {"broadcast": "BroadcastHashJoin", "merge": "SortMergeJoin", "shuffle_hash": "ShuffledHashJoin"}
    for strategy, node in names.items():
        j = join_with_strategy(r, s, ["series_id"], "left", strategy)
        j.collect()
        assert node in j._jdf.queryExecution().executedPlan().toString()


def test_partitioned_join_prunes(spark, sf001):
    df = R.join_partitioned_readings(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-04-01" in plan


def test_clustered_join_adds_no_exchange(spark, sf001):
    plan = R.join_clustered_readings(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 2 and all("REPARTITION_BY_NUM" in line for line in exchanges)


def test_far_values_of_small_groups(spark):
    from tessera.operators.outliers import far_values
    rows = [("a", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("b", 5.0)] * 3 + [("b", 5.1), ("c", None), ("d", float("nan"))]
    far = far_values(spark.createDataFrame(rows, "g string, v double"), "g", "v")
    assert sorted(map(tuple, far.collect())) == [("a", 100.0, 3.0, 1.0), ("b", 5.1, 5.0, 0.0)]
    assert far_values(spark.createDataFrame([], "g string, v double"), "g", "v").count() == 0
