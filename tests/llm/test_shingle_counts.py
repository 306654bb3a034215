"""The counts that tell rare shingles from common ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm.near_copies import _shingle_counts


def test_every_shingle_of_every_text_is_counted(spark):
    """Made-up texts: 12,000 with one shingle each, and one with 2997."""
    short = spark.range(12_000).select(F.concat(F.lit("one two three "), F.col("id")).alias("_text"))
    long = spark.createDataFrame([(" ".join(f"w{i}" for i in range(3000)),)], "_text string")
    counts = _shingle_counts(short.unionByName(long).select(F.col("_text").cast("binary")), 4)
    assert counts.sum() == 12_000 + 2997
