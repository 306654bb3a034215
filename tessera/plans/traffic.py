"""Jobs over monthly route traffic: table round trips, CTAS, a database and its
description, named views, and resolving corrections into current figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import keyed_uniform, month_number
from tessera.operators.corrections import latest_per_key, merge_latest
from tessera.operators.forecasts import seasonal_forecast
from tessera.plans.inputs import table
from tessera.session import fresh_database, fresh_name, fresh_path
from tessera.sources import catalog

TRAFFIC_COLUMNS = ["traffic_id", "route", "year", "month", "passengers", "recorded_at"]


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "monthly_traffic")


def with_month_number(df: DataFrame) -> DataFrame:
    return df.withColumn("month_num", month_number("month"))


MONTH_NUM_SQL = """CASE WHEN lower(trim(month)) IN ('january', 'jan') THEN 1
  WHEN lower(trim(month)) IN ('february', 'feb') THEN 2 WHEN lower(trim(month)) IN ('march', 'mar') THEN 3
  WHEN lower(trim(month)) IN ('april', 'apr') THEN 4 WHEN lower(trim(month)) IN ('may') THEN 5
  WHEN lower(trim(month)) IN ('june', 'jun') THEN 6 WHEN lower(trim(month)) IN ('july', 'jul') THEN 7
  WHEN lower(trim(month)) IN ('august', 'aug') THEN 8 WHEN lower(trim(month)) IN ('september', 'sep') THEN 9
  WHEN lower(trim(month)) IN ('october', 'oct') THEN 10 WHEN lower(trim(month)) IN ('november', 'nov') THEN 11
  WHEN lower(trim(month)) IN ('december', 'dec') THEN 12 END"""


def save_managed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic saved as a managed zlib ORC table and read back."""
    db = fresh_database(spark, "traffic")
    return catalog.save_managed(_traffic(spark, data_dir), f"{db}.monthly_traffic", fmt="orc",
                                compression="zlib", mode="errorifexists")


SAVE_MANAGED_TRAFFIC_SQL = "SELECT * FROM monthly_traffic"


def traffic_totals_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger totals per year and month from a CTAS that leaves an existing table alone."""
    db = fresh_database(spark, "traffic")
    view = fresh_name("traffic_src")
    with_month_number(_traffic(spark, data_dir)).createOrReplaceTempView(view)
    query = (f"SELECT year, month_num, count(*) AS records, "
             f"sum(CASE WHEN passengers >= 0 THEN passengers END) AS passengers "
             f"FROM {view} GROUP BY year, month_num")
    return catalog.create_table_as(spark, f"{db}.traffic_totals", query, fmt="orc",
                                   options={"compression": "zlib"}, if_not_exists=True)


TRAFFIC_TOTALS_CTAS_SQL = f"""
SELECT year, CAST({MONTH_NUM_SQL} AS INTEGER) AS month_num, count(*) AS records,
       sum(CASE WHEN passengers >= 0 THEN passengers END) AS passengers
FROM monthly_traffic GROUP BY 1, 2
"""


def traffic_partitioned_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic as a table partitioned on derived year (pt1) and month number (pt2)."""
    db = fresh_database(spark, "traffic")
    view = fresh_name("traffic_src")
    _traffic(spark, data_dir).withColumn("pt1", F.col("year")).withColumn(
        "pt2", month_number("month")).createOrReplaceTempView(view)
    return catalog.create_partitioned_as(spark, f"{db}.traffic_parts", f"SELECT * FROM {view}", ["pt1", "pt2"])


TRAFFIC_PARTITIONED_CTAS_SQL = f"""
SELECT *, year AS pt1, CAST({MONTH_NUM_SQL} AS INTEGER) AS pt2 FROM monthly_traffic
"""


def save_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens and traffic stored in a database created (if absent) at a chosen
    location; one row per table with its row count as read back."""
    db = fresh_name("store")
    location = fresh_path(spark, "store-db")
    tables = {"specimens": table(spark, data_dir, "specimens"), "monthly_traffic": _traffic(spark, data_dir)}
    catalog.save_to_database(spark, tables, db, location)
    counts = [spark.table(f"{db}.{name}").groupBy().agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    return counts[0].unionByName(counts[1])


SAVE_TO_DATABASE_SQL = """
SELECT 'specimens' AS table_name, count(*) AS row_count FROM specimens
UNION ALL SELECT 'monthly_traffic', count(*) FROM monthly_traffic
"""


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe a fresh database holding specimens (Parquet) and traffic (ORC
    partitioned by year) as one table of columns, types and layout."""
    db = fresh_database(spark, "report")
    table(spark, data_dir, "specimens").write.format("parquet").saveAsTable(f"{db}.specimens")
    (_traffic(spark, data_dir).write.format("orc").option("compression", "zlib")
     .partitionBy("year").saveAsTable(f"{db}.monthly_traffic"))
    return catalog.catalog_report(spark, db)


CATALOG_REPORT_SQL = """
WITH cols AS (
  SELECT table_name, column_name, ordinal_position AS pos,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name IN ('specimens', 'monthly_traffic'))
SELECT table_name, column_name,
       CAST(CASE WHEN table_name = 'monthly_traffic' AND column_name = 'year' THEN 6
                 WHEN table_name = 'monthly_traffic' AND pos > 3 THEN pos - 1 ELSE pos END AS INTEGER) AS position,
       data_type, (table_name = 'monthly_traffic' AND column_name = 'year') AS is_partition,
       CASE table_name WHEN 'specimens' THEN 'parquet' ELSE 'orc' END AS format
FROM cols
"""


def query_named_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic named as a cached view and queried with SQL: rows and distinct routes per year."""
    view = fresh_name("traffic_view")
    sql = f"SELECT year, count(*) AS records, count(DISTINCT route) AS routes FROM {view} GROUP BY year"
    return catalog.query_view(_traffic(spark, data_dir), view, sql, replace=True, cache=True)


QUERY_NAMED_VIEW_SQL = "SELECT year, count(*) AS records, count(DISTINCT route) AS routes FROM monthly_traffic GROUP BY year"


def current_traffic(df: DataFrame) -> DataFrame:
    """One row per (route, year, month_num): the latest recorded figure
    (ties to the larger traffic_id); months that do not parse are left out."""
    numbered = with_month_number(df).where(F.col("month_num").isNotNull())
    return latest_per_key(numbered, ["route", "year", "month_num"], ["recorded_at", "traffic_id"], ["passengers"])


UPSERT_COLUMNS = ["route", "year", "month_num", "traffic_id", "passengers", "recorded_at"]


def upsert_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge traffic and its corrections into a table of current figures.

    The records are merged as two batches split by a keyed draw, the later
    batch first, and the first batch is merged again: the result is the same as
    one merge of everything, since later records always win.
    """
    db = fresh_database(spark, "upsert")
    target = f"{db}.traffic_current"
    raw = with_month_number(_traffic(spark, data_dir))
    u = keyed_uniform(7, "traffic_id")
    batches = [raw.where(u < 0.5), raw.where(u >= 0.5)]
    out = None
    for batch in (batches[1], batches[0], batches[0]):
        out = merge_latest(spark, target, batch.where(F.col("month_num").isNotNull()),
                           ["route", "year", "month_num"], ["recorded_at", "traffic_id"], ["passengers"],
                           "year", UPSERT_COLUMNS)
    return out.select(*UPSERT_COLUMNS)


CURRENT_TRAFFIC_SQL = f"""
SELECT route, year, month_num, traffic_id, passengers, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY route, year, month_num
                               ORDER BY recorded_at DESC, traffic_id DESC) AS rn
  FROM (SELECT *, CAST({MONTH_NUM_SQL} AS INTEGER) AS month_num FROM monthly_traffic) t
  WHERE month_num IS NOT NULL) s
WHERE rn = 1
"""
UPSERT_MONTHLY_TRAFFIC_SQL = CURRENT_TRAFFIC_SQL


def traffic_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current passengers per year and month across routes (NULL and -1 ignored)."""
    cur = current_traffic(_traffic(spark, data_dir))
    return cur.groupBy("year", "month_num").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum(F.when(F.col("passengers") != -1, F.col("passengers"))).alias("passengers"))


TRAFFIC_MONTHLY_TOTALS_SQL = f"""
SELECT year, month_num, count(*) AS routes, sum(CASE WHEN passengers <> -1 THEN passengers END) AS passengers
FROM ({CURRENT_TRAFFIC_SQL}) c GROUP BY year, month_num
"""


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route's expected passengers for the next twelve months, and for the last known
    year from the figures before it."""
    usable = current_traffic(_traffic(spark, data_dir)).where("passengers >= 0")
    figures = usable.select("route", (12 * F.col("year") + F.col("month_num") - 1).alias("month"),
                            F.col("passengers").alias("value"))
    return seasonal_forecast(figures, "route").select(
        "route", F.floor(F.col("month") / 12).alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month_num"),
        "is_check", "actual", "year_before", "forecast")
