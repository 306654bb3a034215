"""Text forms of instants and GeoJSON records, whatever the session's time zone."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_text
from tessera.operators.joins import join_with_strategy


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_text(spark, zone):
    micros = [1_772_937_000_000_000, -1, 1_772_937_000_250_000, None]
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(micros)], "i int, m long")
    got = [r[0] for r in rows.orderBy("i").select(utc_text(F.timestamp_micros("m"))).collect()]
    assert got == ["2026-03-08 02:30:00", "1969-12-31 23:59:59.999999", "2026-03-08 02:30:00.25", None]


def test_oversized_broadcast_is_an_error(spark):
    with pytest.raises(ValueError, match="too many to broadcast"):
        join_with_strategy(spark.range(3), spark.range(9), ["id"], "inner", "broadcast", max_broadcast_rows=5)
