"""Traffic and catalog jobs against SQL, plus layout and idempotence checks."""

from __future__ import annotations

import pytest

from tessera.functions import month_number
from tessera.plans import traffic as T
from tessera.session import fresh_database
from tessera.operators.corrections import merge_latest
from tests.oracle import assert_same, duck

CASES = [
    (T.save_managed_traffic, T.SAVE_MANAGED_TRAFFIC_SQL),
    (T.traffic_totals_ctas, T.TRAFFIC_TOTALS_CTAS_SQL),
    (T.traffic_partitioned_ctas, T.TRAFFIC_PARTITIONED_CTAS_SQL),
    (T.save_to_database, T.SAVE_TO_DATABASE_SQL),
    (T.catalog_report, T.CATALOG_REPORT_SQL),
    (T.query_named_view, T.QUERY_NAMED_VIEW_SQL),
    (T.upsert_monthly_traffic, T.UPSERT_MONTHLY_TRAFFIC_SQL),
    (T.traffic_monthly_totals, T.TRAFFIC_MONTHLY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_month_names(spark):
    df = spark.createDataFrame([(" January",), ("FEB",), ("sept",), ("may ",), (None,), ("Dec",)], "m string")
    got = [r[0] for r in df.select(month_number("m")).collect()]
    assert got == [1, 2, None, 5, None, 12]


def test_managed_save_refuses_existing_table(spark, sf001):
    from tessera.sources.catalog import save_managed
    db = fresh_database(spark, "t")
    df = spark.read.parquet(f"{sf001}/monthly_traffic.parquet")
    save_managed(df, f"{db}.t", mode="errorifexists")
    with pytest.raises(Exception):
        save_managed(df, f"{db}.t", mode="errorifexists")
    assert save_managed(df, f"{db}.t", mode="overwrite").count() == df.count()


def test_ctas_leaves_existing_table(spark):
    from tessera.sources.catalog import create_table_as
    db = fresh_database(spark, "t")
    first = create_table_as(spark, f"{db}.c", "SELECT 1 AS x", options={"compression": "zlib"})
    again = create_table_as(spark, f"{db}.c", "SELECT 2 AS x", options={"compression": "zlib"})
    assert [r.x for r in first.collect()] == [1] and [r.x for r in again.collect()] == [1]


def test_merge_never_replaces_newer(spark):
    db = fresh_database(spark, "m")
    cols = ["route", "year", "month_num", "traffic_id", "passengers", "recorded_at"]
    schema = "route string, year long, month_num int, traffic_id long, passengers long, recorded_at string"
    new = spark.createDataFrame([("A", 2020, 1, 2, 20, "2021-01-02")], schema)
    old = spark.createDataFrame([("A", 2020, 1, 1, 10, "2021-01-01"), ("B", 2021, 2, 3, 5, "2021-03-01")], schema)
    target = f"{db}.cur"
    for batch in (new, old, old):
        out = merge_latest(spark, target, batch, ["route", "year", "month_num"], ["recorded_at", "traffic_id"],
                           ["passengers"], "year", cols)
    got = sorted((r.route, r.passengers) for r in out.collect())
    assert got == [("A", 20), ("B", 5)]


def test_save_to_database_twice(spark, sf001):
    from tessera.sources.catalog import save_to_database
    from tessera.session import fresh_name, fresh_path
    db, loc = fresh_name("d"), fresh_path(spark, "d")
    df = spark.read.parquet(f"{sf001}/specimens.parquet")
    save_to_database(spark, {"specimens": df}, db, loc)
    save_to_database(spark, {"specimens": df}, db, loc)
    assert spark.table(f"{db}.specimens").count() == df.count()
    described = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE DATABASE {db}").collect()}
    assert loc.split(":")[-1] in described["Location"]


def test_forecast_beats_the_year_before(spark, data_root):
    rows = T.traffic_forecast(spark, f"{data_root}/sf0.1").collect()
    assert len(rows) == 24 * len({r.route for r in rows}) and all(r.forecast is None or r.forecast >= 0 for r in rows)
    known = [r for r in rows if r.is_check and None not in (r.actual, r.year_before, r.forecast)]
    assert sum(abs(r.actual - r.forecast) for r in known) < sum(abs(r.actual - r.year_before) for r in known)


def test_check_forecasts_ignore_the_last_year(spark):
    from tessera.operators.forecasts import seasonal_forecast
    figures = [(s, m, 100 * s + m % 12 + m // 12) for s in (1, 2) for m in range(48)] + [(3, 47, 7)]
    changed = [(s, m, v * 9 if m > 35 else v) for s, m, v in figures]

    def checks(rows):
        found = seasonal_forecast(spark.createDataFrame(rows, "route long, month long, value long"), "route")
        return sorted((r.route, r.month, r.forecast) for r in found.where("is_check").collect())

    assert checks(figures) == checks(changed)
    assert [f for s, _, f in checks(figures) if s == 3] == [None] * 12
    assert seasonal_forecast(spark.createDataFrame([], "route long, month long, value long"), "route").count() == 0
