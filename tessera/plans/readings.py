"""Jobs over the sensor readings: keyed thinning, per-series counts, samples,
layouts, table round trips, layout-aware joins, ingestion and sketches.

Readings may arrive twice as identical rows; jobs that speak of "readings as
stored" keep the copies, jobs about distinct readings drop them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import utc_date, utc_text
from tessera.operators import joins, relational, sampling
from tessera.operators.ranking import with_position
from tessera.operators.cleaning import clean_readings
from tessera.operators.daily import daily_values
from tessera.operators.outliers import far_values
from tessera.plans.inputs import table
from tessera.session import fresh_database
from tessera.sources import catalog

THIN_SEED = 3
THIN_TARGET = 10
FRACTION_SEED = 5
FRACTION = 0.1


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "readings")


# -- keyed per-series thinning ---------------------------------------------------------

def thin_series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten readings per series: a row is kept with probability 10 / (timed
    rows of its series), keyed on reading_id so copies go together."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts", "value1")
    return sampling.sample_per_group(r, ["series_id"], THIN_TARGET, "ts", "reading_id", THIN_SEED)


def thin_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each series kept after the ten-per-series thinning (series keeping none are absent)."""
    kept = thin_series_sample(spark, data_dir)
    return relational.count_rows(kept, ["series_id"], "kept")


def thin_series_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows per series at target sizes 5, 10 and 50, from one shared draw."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts")
    return sampling.thinning_sizes(r, "series_id", [5, 10, 50], "ts", "reading_id", THIN_SEED)


def flag_series_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with ``kept``: whether the ten-per-series thinning keeps it."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts")
    return sampling.flag_per_group(r, ["series_id"], THIN_TARGET, "ts", "reading_id", THIN_SEED)


def with_series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the number of timestamped readings in its series."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts")
    return sampling.with_group_count(r, ["series_id"], "ts", "timed_rows")


THIN_DRAW_SQL = "(('0x' || substr(md5('3:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0)"

THIN_SERIES_SAMPLE_SQL = f"""
WITH sized AS (
  SELECT reading_id, series_id, ts, value1,
         count(ts) OVER (PARTITION BY series_id) AS size,
         {THIN_DRAW_SQL} AS u
  FROM readings)
SELECT reading_id, series_id, ts, value1 FROM sized WHERE size > 0 AND u * size <= 10
"""

THIN_SERIES_COUNTS_SQL = f"""
SELECT series_id, count(*) AS kept FROM ({THIN_SERIES_SAMPLE_SQL}) s GROUP BY series_id
"""

THIN_SERIES_SIZES_SQL = f"""
WITH sized AS (
  SELECT series_id, count(ts) OVER (PARTITION BY series_id) AS size, {THIN_DRAW_SQL} AS u
  FROM readings)
SELECT n, series_id, max(size) AS timed_rows, count(*) FILTER (WHERE u * size <= n) AS kept
FROM sized, (VALUES (5), (10), (50)) AS t(n)
WHERE size > 0
GROUP BY n, series_id
"""

FLAG_SERIES_SAMPLE_SQL = f"""
SELECT reading_id, series_id, ts,
       coalesce(count(ts) OVER (PARTITION BY series_id) > 0
                AND {THIN_DRAW_SQL} * count(ts) OVER (PARTITION BY series_id) <= 10, false) AS kept
FROM readings
"""

WITH_SERIES_COUNT_SQL = """
SELECT reading_id, series_id, ts, count(ts) OVER (PARTITION BY series_id) AS timed_rows FROM readings
"""


# -- counts, presence, recency ---------------------------------------------------------

def series_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series ranked by row count, largest first (ties by series_id); dense positions."""
    counts = relational.count_rows(_readings(spark, data_dir), ["series_id"], "readings")
    ranked = with_position(counts, [F.col("readings").desc(), F.col("series_id").asc()])
    return ranked.select(F.col("position").cast("int").alias("position"), "series_id", "readings")


SERIES_ROW_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, series_id) AS INTEGER) AS position,
       series_id, count(*) AS readings
FROM readings GROUP BY series_id
"""


def series_value_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and present (non-NULL, non-NaN) value1 per series and UTC day."""
    r = _readings(spark, data_dir).withColumn("date", utc_date("ts"))
    return r.groupBy("series_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(relational.present("value1")).alias("present"))


SERIES_VALUE_PRESENCE_SQL = """
SELECT series_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS readings,
       count(*) FILTER (WHERE value1 IS NOT NULL AND NOT isnan(value1)) AS present
FROM readings GROUP BY 1, 2
"""


def last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most recent readings (ts, then reading_id, descending)."""
    r = _readings(spark, data_dir).where(F.col("ts").isNotNull())
    top = relational.take_rows(r.select("reading_id", "series_id", "ts", "value1"), 100,
                               [F.col("ts").desc(), F.col("reading_id").desc()])
    # At most 100 rows reach this window, so a single partition is the right plan.
    w = Window.orderBy(F.col("ts").desc(), F.col("reading_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "reading_id", "series_id", "ts", "value1")


LAST_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, reading_id DESC) AS INTEGER) AS position,
       reading_id, series_id, ts, value1
FROM readings WHERE ts IS NOT NULL ORDER BY ts DESC, reading_id DESC LIMIT 100
"""


def late_arrivals(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    """Per series: distinct timed readings, how many arrived more than ``hours``
    after their ts, and the longest delay in hours - the input for choosing a
    streaming watermark. Copies are counted once (the first aggregate keys on
    (series_id, reading_id) and combines map-side)."""
    r = _readings(spark, data_dir).where(F.col("ts").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
    per_reading = r.groupBy("series_id", "reading_id").agg(F.max(delay).alias("delay_h"))
    return per_reading.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("delay_h") > F.lit(hours), 1)).alias("late"),
        F.max("delay_h").alias("max_delay_hours"))


LATE_ARRIVALS_SQL = """
SELECT series_id, count(*) AS readings, count(*) FILTER (WHERE delay_h > 1.0) AS late, max(delay_h) AS max_delay_hours
FROM (SELECT series_id, reading_id, max((epoch_us(received_at) - epoch_us(ts)) / 3600000000e0) AS delay_h
      FROM readings WHERE ts IS NOT NULL GROUP BY series_id, reading_id) r
GROUP BY series_id
"""


# -- samples ---------------------------------------------------------------------------

def sample_readings_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible ten percent sample keyed on reading_id."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts", "value1")
    return sampling.sample_rows(r, FRACTION, "reading_id", FRACTION_SEED)


def readings_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings the ten percent sample leaves out."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts", "value1")
    return sampling.sample_rows_complement(r, FRACTION, "reading_id", FRACTION_SEED)


FRACTION_DRAW_SQL = "(('0x' || substr(md5('5:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0)"
SAMPLE_READINGS_FRACTION_SQL = f"SELECT reading_id, series_id, ts, value1 FROM readings WHERE {FRACTION_DRAW_SQL} <= 0.1"
READINGS_COMPLEMENT_SQL = f"SELECT reading_id, series_id, ts, value1 FROM readings WHERE {FRACTION_DRAW_SQL} > 0.1"


# -- projections and layout ------------------------------------------------------------

def cluster_readings_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 hash partitions by series_id, each sorted by ts alone (NULL first)."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts", "value1")
    return relational.cluster_rows(r, 10, ["series_id"], [F.col("ts").asc_nulls_first()])


CLUSTER_READINGS_BY_SERIES_SQL = "SELECT reading_id, series_id, ts, value1 FROM readings"


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed time-series shape: id, timestamp, value1."""
    return relational.project(_readings(spark, data_dir), keep=["series_id", "ts", "value1"],
                              rename={"series_id": "id", "ts": "timestamp"})


PROJECT_READINGS_SQL = "SELECT series_id AS id, ts AS timestamp, value1 FROM readings"


def readings_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the UTC calendar date of its ts."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts")
    return relational.with_date(r, "ts", "date")


READINGS_WITH_DATE_SQL = "SELECT reading_id, series_id, ts, CAST(timezone('UTC', ts) AS DATE) AS date FROM readings"


def cast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """ts as UTC text, series_id as a 32-bit integer (overflow is an error)."""
    r = _readings(spark, data_dir)
    return r.select("reading_id", utc_text("ts").alias("ts_text"),
                    F.col("series_id").cast("int").alias("series_int"))


CAST_READINGS_SQL = r"""
SELECT reading_id,
       CASE WHEN ts IS NULL THEN NULL
            WHEN date_part('microsecond', ts) % 1000000 = 0 THEN strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S')
            ELSE strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') || '.' ||
                 rtrim(lpad(CAST(date_part('microsecond', ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS ts_text,
       CAST(series_id AS INTEGER) AS series_int
FROM readings
"""


# -- table round trips -----------------------------------------------------------------

def _readings_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select("reading_id", "series_id", "ts", utc_date("ts").alias("date"), "value1")


def save_readings_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as a zlib ORC table in 10 buckets on series_id, ts-sorted inside."""
    db = fresh_database(spark, "readings")
    return catalog.save_bucketed(_readings_with_date(spark, data_dir), f"{db}.readings_bucketed", 10,
                                 ["series_id"], ["ts"], fmt="orc", compression="zlib", mode="overwrite")


SAVE_READINGS_BUCKETED_SQL = """
SELECT reading_id, series_id, ts, CAST(timezone('UTC', ts) AS DATE) AS date, value1 FROM readings
"""


def save_readings_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in one directory per UTC day (NULL ts in the NULL partition),
    ts-sorted files, zlib ORC; the partition column comes back last."""
    db = fresh_database(spark, "readings")
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts", "value1",
                                          utc_date("ts").alias("date"))
    return catalog.save_partitioned(r, f"{db}.readings_by_day", ["date"], ["ts"],
                                    fmt="orc", compression="zlib", mode="overwrite")


SAVE_READINGS_PARTITIONED_SQL = """
SELECT reading_id, series_id, ts, value1, CAST(timezone('UTC', ts) AS DATE) AS date FROM readings
"""


# -- layout-aware joins ----------------------------------------------------------------

def join_bucketed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings joined to per-series statistics, both stored in 10 buckets on
    series_id, so the sort-merge join reads matching buckets with no exchange."""
    db = fresh_database(spark, "bucketed")
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts")
    return joins.join_bucketed(r, f"{db}.readings", f"{db}.series_stats", 10)


JOIN_BUCKETED_READINGS_SQL = """
SELECT reading_id, series_id, ts,
       count(*) OVER (PARTITION BY series_id) AS series_rows,
       min(ts) OVER (PARTITION BY series_id) AS first_ts,
       max(ts) OVER (PARTITION BY series_id) AS last_ts
FROM readings
"""


def join_clustered_readings(spark: SparkSession, data_dir: str, partitions: int = 10) -> DataFrame:
    """Readings clustered by series_id (as a CLUSTER BY view) joined to per-series
    statistics computed from that same clustering: each side is shuffled once by
    the clustering, and neither the aggregate nor the sort-merge join adds an
    exchange of its own."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts")
    clustered = joins.cluster_by(r, partitions, ["series_id"])
    stats = clustered.groupBy("series_id").agg(F.count(F.lit(1)).alias("series_rows"),
                                               F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    joined = joins.join_clustered(clustered, stats, ["series_id"])
    return joined.select("reading_id", "series_id", "ts", "series_rows", "first_ts", "last_ts")


JOIN_CLUSTERED_READINGS_SQL = JOIN_BUCKETED_READINGS_SQL


def join_partitioned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """April readings joined to daily summaries; both tables are partitioned by
    day, so only April directories are read on either side."""
    db = fresh_database(spark, "by_day")
    r = _readings(spark, data_dir).select("reading_id", "ts", "value1", utc_date("ts").alias("date"))
    return joins.join_partitioned_days(r, f"{db}.readings", f"{db}.daily", "2026-04-01", "2026-04-30")


JOIN_PARTITIONED_READINGS_SQL = """
WITH r AS (SELECT reading_id, CAST(timezone('UTC', ts) AS DATE) AS date, value1 FROM readings),
     d AS (SELECT date, count(*) AS day_rows,
                  avg(value1) FILTER (WHERE value1 IS NOT NULL AND NOT isnan(value1)) AS day_mean
           FROM r WHERE date IS NOT NULL GROUP BY date)
SELECT r.reading_id, r.date, r.value1, d.day_rows, d.day_mean
FROM r JOIN d ON r.date = d.date
WHERE r.date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
"""


def join_series_summary_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same left join of readings to a per-series summary by broadcast,
    sort-merge and shuffled hash join; the rows agree apart from the label."""
    r = _readings(spark, data_dir).select("reading_id", "series_id")
    summary = relational.count_rows(r, ["series_id"], "series_rows")
    parts = []
    for strategy in ("broadcast", "merge", "shuffle_hash"):
        joined = joins.join_with_strategy(r, summary, ["series_id"], "left", strategy)
        parts.append(joined.select(F.lit(strategy).alias("strategy"), "reading_id", "series_id", "series_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


JOIN_SERIES_SUMMARY_STRATEGIES_SQL = """
SELECT s.strategy, r.reading_id, r.series_id, r.series_rows
FROM (SELECT reading_id, series_id, count(*) OVER (PARTITION BY series_id) AS series_rows FROM readings) r,
     (VALUES ('broadcast'), ('merge'), ('shuffle_hash')) AS s(strategy)
"""


# -- ingestion -------------------------------------------------------------------------

def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings deduplicated and cleaned into a bucketed zlib ORC table."""
    db = fresh_database(spark, "ingest")
    return ingest_into(_readings(spark, data_dir), f"{db}.readings")


def ingest_into(raw: DataFrame, name: str, buckets: int = 10) -> DataFrame:
    """Drop repeated deliveries, clean values, and overwrite ``name`` as a
    managed zlib ORC table in ``buckets`` buckets on series_id sorted by ts.

    A task takes one stretch of time of a bucket, or of a few small ones. So the
    files of a bucket follow each other in time, and neither a bucket nor a long
    series has to fit into one task.
    """
    distinct = clean_readings(raw.dropDuplicates(["series_id", "reading_id"]))
    laid = distinct.repartitionByRange(F.pmod(F.hash("series_id"), F.lit(buckets)), "ts")
    return catalog.save_bucketed(laid, name, buckets, ["series_id"], ["ts"],
                                 fmt="orc", compression="zlib", mode="overwrite", partitioned=True)


INGEST_READINGS_SQL = """
SELECT DISTINCT reading_id, series_id, ts, CAST(timezone('UTC', ts) AS DATE) AS date, received_at,
       lower(trim(sensor)) AS sensor, CASE WHEN isnan(value1) THEN NULL ELSE value1 END AS value1,
       value2, lat, lon, note
FROM readings
"""


# -- daily series ----------------------------------------------------------------------

def series_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series as one row a day without gaps: readings, median value, and the value carried forward."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "ts", "value1").dropDuplicates(["reading_id"])
    return daily_values(r)


SERIES_DAILY_VALUES_SQL = """
WITH r AS (SELECT DISTINCT reading_id, series_id, CAST(timezone('UTC', ts) AS DATE) AS date, value1
           FROM readings WHERE ts IS NOT NULL),
     d AS (SELECT series_id, date, count(*) AS readings, median(value1) FILTER (NOT isnan(value1)) AS value
           FROM r GROUP BY ALL),
     c AS (SELECT series_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
           FROM r GROUP BY series_id)
SELECT series_id, date, coalesce(readings, 0) AS readings, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date) AS filled
FROM c LEFT JOIN d USING (series_id, date)
"""


# -- outliers --------------------------------------------------------------------------

def quarantine_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from what their series normally reports, stored apart from all others.

    The cleaned table holds every other distinct reading unchanged, those without a value too."""
    db = fresh_database(spark, "outliers")
    distinct = _readings(spark, data_dir).dropDuplicates(["reading_id"])
    far = far_values(distinct.select("reading_id", "series_id", "ts", "value1"), "series_id", "value1")
    far.write.saveAsTable(f"{db}.outliers")
    outliers = spark.table(f"{db}.outliers")
    distinct.join(outliers.select("reading_id"), "reading_id", "left_anti").write.saveAsTable(f"{db}.cleaned")
    return outliers


QUARANTINE_OUTLIERS_SQL = """
WITH v AS (SELECT DISTINCT reading_id, series_id, ts, value1 FROM readings WHERE NOT isnan(value1)),
     t AS (SELECT *, median(value1) OVER (PARTITION BY series_id) AS typical FROM v),
     s AS (SELECT *, median(abs(value1 - typical)) OVER (PARTITION BY series_id) AS spread FROM t)
SELECT reading_id, series_id, ts, value1, typical, spread FROM s
WHERE 0.6745e0 * abs(value1 - typical) > 3.5e0 * spread
"""


# -- sketches --------------------------------------------------------------------------

def approx_series_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: exact value count and approximate median and 95th percentile
    (rank error far below 1%), from mergeable sketches combined map-side."""
    r = _readings(spark, data_dir).select("reading_id", "series_id", "value1").dropDuplicates(["reading_id"])
    v = r.where(F.col("value1").isNotNull() & ~F.isnan("value1"))
    q = F.percentile_approx("value1", [0.5, 0.95], 10000)
    return (v.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("series_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))

