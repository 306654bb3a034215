"""Catalog tables: managed, external, partitioned and bucketed tables, CTAS,
databases at a location, named views, and a queryable description of a database.

Layout rules worth knowing: keyword arguments such as ``bucketBy=`` passed to
``saveAsTable`` are silently stored as properties, so buckets go through
``DataFrameWriter.bucketBy``; a partitioned table moves partition columns to the
end of its schema; and codecs are always passed explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def save_managed(df: DataFrame, name: str, fmt: str = "orc", compression: str | None = "zlib",
                 mode: str = "errorifexists") -> DataFrame:
    """Save as a managed table and return it as read back. Fails if the table
    exists unless ``mode`` is overwrite (which replaces, never appends)."""
    writer = df.write.format(fmt).mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def save_external(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                  compression: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Save as an external table whose files live at ``path`` and outlast a drop."""
    writer = df.write.format(fmt).mode(mode).option("path", path)
    if compression:
        writer = writer.option("compression", compression)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def attach_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """(Re)create a catalog entry over files already at ``path``."""
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def save_partitioned(df: DataFrame, name: str, by: Sequence[str], sort_by: Sequence[str] = (),
                     fmt: str = "orc", compression: str | None = "zlib", mode: str = "overwrite",
                     partitions: int | None = None) -> DataFrame:
    """One directory per value of ``by``, files sorted by ``sort_by`` inside.

    Rows are range-partitioned on (by, sort_by) before writing: each task then
    writes contiguous, already ordered runs, and a partition value holding a
    large share of the data is spread over several tasks instead of one.
    """
    keys = [*by, *sort_by]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    writer = laid.write.format(fmt).mode(mode).partitionBy(*by)
    if compression:
        writer = writer.option("compression", compression)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def save_bucketed(df: DataFrame, name: str, n: int, by: Sequence[str], sort_by: Sequence[str] = (),
                  fmt: str = "orc", compression: str | None = "zlib", mode: str = "overwrite",
                  partitioned: bool = False) -> DataFrame:
    """``n`` hash buckets on ``by``, rows sorted by ``sort_by`` inside each bucket.

    The rows are first hash-partitioned the same way the buckets are (unless the
    caller already did, ``partitioned=True``), so each task writes exactly one
    sorted file per bucket; joins and aggregations on ``by`` over this table
    then need no exchange.
    """
    laid = df if partitioned else df.repartition(n, *by)
    writer = laid.write.format(fmt).mode(mode).bucketBy(n, by[0], *by[1:])
    if sort_by:
        writer = writer.sortBy(sort_by[0], *sort_by[1:])
    if compression:
        writer = writer.option("compression", compression)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def _options_sql(options: Mapping[str, str] | None) -> str:
    if not options:
        return ""
    body = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    return f" OPTIONS ({body})"


def create_table_as(spark: SparkSession, name: str, query: str, fmt: str = "orc",
                    options: Mapping[str, str] | None = None, if_not_exists: bool = True) -> DataFrame:
    """CREATE TABLE [IF NOT EXISTS] ... USING fmt OPTIONS (...) AS query.
    An existing table is left untouched when ``if_not_exists`` is set."""
    guard = " IF NOT EXISTS" if if_not_exists else ""
    spark.sql(f"CREATE TABLE{guard} {name} USING {fmt}{_options_sql(options)} AS {query}")
    return spark.table(name)


def create_partitioned_as(spark: SparkSession, name: str, query: str, partition_cols: Sequence[str],
                          fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """CTAS partitioned on columns the query derives; originals stay in the data."""
    cols = ", ".join(partition_cols)
    spark.sql(f"CREATE TABLE {name} USING {fmt}{_options_sql(options)} PARTITIONED BY ({cols}) AS {query}")
    return spark.table(name)


def save_to_database(spark: SparkSession, tables: Mapping[str, DataFrame], db: str,
                     location: str | None = None, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Create ``db`` if absent (optionally at ``location``) and store each table in it."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    for name, df in tables.items():
        df.write.format(fmt).mode(mode).saveAsTable(f"{db}.{name}")


def table_format(spark: SparkSession, qualified: str) -> str:
    """The storage format (provider) of a catalog table, lower case."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    for r in rows:
        if r["col_name"].strip().lower() == "provider":
            return r["data_type"].strip().lower()
    return "hive"


def catalog_report(spark: SparkSession, db: str) -> DataFrame:
    """One row per (table, column) of ``db``: position in the schema (partition
    columns last), SQL type, whether it partitions the table, and the format.

    Reads catalog metadata only; its size is that of the catalog, not the data.
    """
    rows = []
    for t in spark.catalog.listTables(db):
        if t.isTemporary:
            continue
        qualified = f"{db}.{t.name}"
        fmt = table_format(spark, qualified)
        for pos, c in enumerate(spark.catalog.listColumns(qualified), start=1):
            rows.append((t.name.lower(), c.name.lower(), pos, c.dataType.lower(), bool(c.isPartition), fmt))
    schema = ("table_name string, column_name string, position int, data_type string, "
              "is_partition boolean, format string")
    return spark.createDataFrame(rows, schema)


def query_view(df: DataFrame, name: str, sql: str, replace: bool = True, cache: bool = True) -> DataFrame:
    """Name ``df`` as a temporary view (replacing or not), optionally cache it, and run ``sql``."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    spark = df.sparkSession
    if cache:
        spark.catalog.cacheTable(name)
    return spark.sql(sql)


def bucket_spec(spark: SparkSession, qualified: str) -> dict[str, str]:
    """Bucket and sort columns as recorded in the table description."""
    found = {}
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
        key = (r["col_name"] or "").strip()
        if key in ("Num Buckets", "Bucket Columns", "Sort Columns", "Provider", "Location"):
            found[key] = (r["data_type"] or "").strip()
    return found


def renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def lower_trim(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
