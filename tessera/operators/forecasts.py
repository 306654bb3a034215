"""Seasonal forecasts of many monthly series in a few aggregations.

A month's forecast is the weighted mean of the same month in earlier years, each raised by the
growth since then. Recent years weigh more. Growth is taken over all series together, because
one series' figures vary too much from year to year to show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight of a year relative to the one after it.
FADE = 0.8
#: Months over which growth is measured.
GROWTH_MONTHS = 60


def _yearly_growth(pairs: DataFrame, last: int) -> float:
    """All figures of the last years up to ``last`` relative to those of twelve months earlier."""
    recent = pairs.where((F.col("month") <= last) & (F.col("month") > last - GROWTH_MONTHS))
    now, before = recent.agg(F.sum("value"), F.sum("year_before")).first()
    return now / before if now and before else 1.0


def _expected(figures: DataFrame, series: str, last: int, growth: float) -> DataFrame:
    """Every series' forecast for each of the twelve months after ``last``, from figures up to it."""
    known = figures.where(F.col("month") <= last)
    ahead = F.pmod(F.col("month") - (last + 1), F.lit(12)) + last + 1
    years = (ahead - F.col("month")) / 12

    def mean(since: Column) -> Column:
        weight = F.pow(F.lit(FADE), since)
        return F.sum(weight * F.col("value") * F.pow(F.lit(growth), since)) / F.sum(weight)

    months = known.groupBy(series, ahead.alias("month")).agg(mean(years).alias("_month"))
    whole = known.groupBy(series).agg(mean((F.lit(last + 6) - F.col("month")) / 12).alias("_whole"))
    return (whole.withColumn("month", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))))
            .join(months, [series, "month"], "left")
            .select(series, "month", F.coalesce("_month", "_whole").alias("forecast")))


def seasonal_forecast(figures: DataFrame, series: str) -> DataFrame:
    """Forecasts for the last known year, as a check, and for the twelve months after it.

    ``figures`` has one ``value`` per series and ``month`` (a running number of months). The
    last month is that of all series together. Returns 24 rows per series: ``month``,
    ``is_check``, ``actual``, ``year_before`` and ``forecast``. Check rows rest on figures from
    before that year only. A month without figures in any year gets the series' weighted mean; a
    series without any figure to use has no forecast. No figures give no rows.
    """
    last = figures.agg(F.max("month")).first()[0]
    if last is None:
        last = 0
    before = figures.select(series, (F.col("month") + 12).alias("month"), F.col("value").alias("year_before"))
    pairs = figures.join(before, [series, "month"])
    expected = _expected(figures, series, last - 12, _yearly_growth(pairs, last - 12)).unionByName(
        _expected(figures, series, last, _yearly_growth(pairs, last)))
    calendar = (figures.select(series).distinct()
                .withColumn("month", F.explode(F.sequence(F.lit(last - 11), F.lit(last + 12)))))
    return (calendar.join(figures.select(series, "month", F.col("value").alias("actual")), [series, "month"], "left")
            .join(before, [series, "month"], "left").join(expected, [series, "month"], "left")
            .select(series, "month", (F.col("month") <= last).alias("is_check"), "actual", "year_before", "forecast"))
