"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# English month names; a month may also be written as its first three letters.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (midnight starts its day); NULL stays NULL."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' in UTC, trailing zeros of the fraction removed."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    second = (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)).cast("decimal(18,6)")
    midnight = utc_date(ts).cast("timestamp_ntz")
    return (midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second)).cast("string")


def month_number(month: Column | str) -> Column:
    """Month 1-12 from a full English name or its first three letters, any case,
    surrounding spaces ignored; other text gives NULL."""
    month = F.col(month) if isinstance(month, str) else month
    text = F.lower(F.trim(month))
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        test = text.isin(name, name[:3])
        expr = F.when(test, F.lit(number)) if expr is None else expr.when(test, F.lit(number))
    return expr.cast("int")
