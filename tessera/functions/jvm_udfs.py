"""Scalar JVM functions: compiled from the Java sources beside this module,
packed as a jar, added to a running session and registered by name.

They run inside the JVM with no Python worker. Arguments are not coerced: a
function declared on 32-bit integers must be given ``CAST(x AS INT)``.
"""

from __future__ import annotations

import glob
import os
import subprocess
import tempfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

SOURCES = os.path.join(os.path.dirname(os.path.abspath(__file__)), "jvm")
JAVA_CLASSES = {"AddOne": "tessera.udf.AddOne", "SecondArgument": "tessera.udf.SecondArgument"}
_built: dict[str, str] = {}


def spark_jars(spark: SparkSession) -> str:
    """Class path of the jars that the running Spark was loaded from."""
    loaded = spark._jvm.java.lang.Class.forName("org.apache.spark.sql.api.java.UDF1")
    jar = loaded.getProtectionDomain().getCodeSource().getLocation().getPath()
    return os.path.join(os.path.dirname(jar), "*")


def build_jar(spark: SparkSession, workdir: str | None = None) -> str:
    """Compile the bundled Java sources against Spark's jars and pack a jar."""
    key = workdir or "<temp>"
    if key in _built and os.path.exists(_built[key]):
        return _built[key]
    out = workdir or tempfile.mkdtemp(prefix="tessera-udf-")
    classes = os.path.join(out, "classes")
    os.makedirs(classes, exist_ok=True)
    sources = sorted(glob.glob(os.path.join(SOURCES, "*.java")))
    done = subprocess.run(["javac", "-nowarn", "-source", "17", "-target", "17", "-cp", spark_jars(spark),
                           "-d", classes, *sources], capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"javac failed: {done.stderr}")
    jar = os.path.join(out, "tessera-udfs.jar")
    subprocess.run(["jar", "cf", jar, "-C", classes, "."], check=True, capture_output=True)
    _built[key] = jar
    return jar


def _build_dir(spark: SparkSession) -> str | None:
    """Build under the shared folder when it is a file system path; otherwise
    in a private folder, since ADD JAR ships the jar to executors itself."""
    from tessera.session import shared_dir
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base}/tessera/udf-build" if base.startswith("/") else None


def register(spark: SparkSession, name: str, class_name: str, returns: DataType = IntegerType(),
             jar: str | None = None) -> None:
    """ADD JAR to the running session (shipped to every executor) and register
    ``class_name`` as the SQL function ``name``."""
    path = jar or build_jar(spark, _build_dir(spark))
    spark.sql(f"ADD JAR '{path}'")
    spark.udf.registerJavaFunction(name, class_name, returns)


def call(name: str, *args: Column) -> Column:
    """Call a registered function from a DataFrame expression."""
    return F.call_function(name, *args)
