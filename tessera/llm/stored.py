"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import fresh_path


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither compute it again
    nor depend on the executors that made it. The files stay in the shared folder,
    whose owner clears it. Very large rows are better read one at a time: give these
    a small ``rows_per_file`` (0: no limit)."""
    path = fresh_path(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
