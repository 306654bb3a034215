"""Irregular readings as one gapless row a day for each series.

The median of a day needs that day's values of one series together; nothing else does.
The calendar comes from each series' first and last day, and values are carried forward
over days, so a series with very many readings never has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import utc_date
from tessera.operators.features import missing


def daily_values(readings: DataFrame, series: str = "series_id", ts: str = "ts", value: str = "value1") -> DataFrame:
    """One row per series and UTC date, from its first reading's date to its last one's.

    ``readings`` counts the day's rows, ``value`` is their median without NULL and NaN, and
    ``filled`` is that or else the latest earlier one. Rows without a time are left out.
    """
    timed = readings.where(F.col(ts).isNotNull()).select(series, utc_date(ts).alias("date"), value)
    days = timed.groupBy(series, "date").agg(
        F.count(F.lit(1)).alias("readings"), F.median(F.when(~missing(value), F.col(value))).alias("value"))
    calendar = (days.groupBy(series).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
                .select(series, F.explode(F.sequence("_first", "_last")).alias("date")))
    so_far = Window.partitionBy(series).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(days, [series, "date"], "left")
            .select(series, "date", F.coalesce("readings", F.lit(0)).alias("readings"), "value",
                    F.last("value", ignorenulls=True).over(so_far).alias("filled")))
