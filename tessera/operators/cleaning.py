"""Value cleaning shared by batch and streaming ingestion of sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import utc_date

READING_COLUMNS = ["reading_id", "series_id", "ts", "date", "received_at", "sensor",
                   "value1", "value2", "lat", "lon", "note"]


def clean_readings(df: DataFrame) -> DataFrame:
    """UTC date of ts; sensor trimmed and lower-cased; NaN value1 as NULL.
    Other values, outliers and NULL timestamps are kept as read."""
    return df.select(
        "reading_id", "series_id", "ts", utc_date("ts").alias("date"), "received_at",
        F.lower(F.trim("sensor")).alias("sensor"),
        F.when(~F.isnan("value1"), F.col("value1")).alias("value1"),
        "value2", "lat", "lon", "note")
