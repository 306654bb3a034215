"""JVM scalar functions applied to passenger counts, from SQL and from columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import jvm_udfs
from tessera.plans.inputs import table
from tessera.session import fresh_name

CONSTANT = 7


def add_one_udf_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """passengers + 1 through the jar's AddOne, called by name in SQL."""
    name = fresh_name("add_one")
    jvm_udfs.register(spark, name, jvm_udfs.JAVA_CLASSES["AddOne"])
    view = fresh_name("traffic")
    table(spark, data_dir, "monthly_traffic").createOrReplaceTempView(view)
    return spark.sql(f"SELECT traffic_id, passengers, {name}(CAST(passengers AS INT)) AS plus_one FROM {view}")


def add_one_udf_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same registered function used in a column expression."""
    name = fresh_name("add_one")
    jvm_udfs.register(spark, name, jvm_udfs.JAVA_CLASSES["AddOne"])
    t = table(spark, data_dir, "monthly_traffic")
    return t.select("traffic_id", "passengers",
                    jvm_udfs.call(name, F.col("passengers").cast("int")).alias("plus_one"))


ADD_ONE_SQL = "SELECT traffic_id, passengers, CAST(passengers + 1 AS INTEGER) AS plus_one FROM monthly_traffic"


def constant_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """A two-argument function whose second argument is fixed to 7 up front."""
    name = fresh_name("constant")
    jvm_udfs.register(spark, name, jvm_udfs.JAVA_CLASSES["SecondArgument"])
    t = table(spark, data_dir, "monthly_traffic")
    return t.select("traffic_id", "passengers",
                    jvm_udfs.call(name, F.col("passengers").cast("int"), F.lit(CONSTANT)).alias("c_out"))


CONSTANT_UDF_SQL = "SELECT traffic_id, passengers, CAST(7 AS INTEGER) AS c_out FROM monthly_traffic"
