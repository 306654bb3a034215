"""Session-level helpers: where this library writes, and a local session for tools.

Jobs that persist tables, stream checkpoints or cut lineage need a folder every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session with neither gets a fresh folder; a cluster session without one is an
    error, since a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, named after ``label``."""
    return f"{shared_dir(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A new catalog identifier built from ``label`` (letters, digits, underscores)."""
    return f"{re.sub(r'[^0-9a-zA-Z_]', '_', label)}_{uuid.uuid4().hex[:10]}"


def fresh_database(spark: SparkSession, label: str = "tessera") -> str:
    """Create a uniquely named database located under the shared folder."""
    name = fresh_name(label)
    location = fresh_path(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def local_session(cpus: int = 8, shuffle_partitions: int | None = None,
                  app: str = "tessera") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution stays on so joins against aggregated sides switch to a
    broadcast once their measured size is known, and skewed partitions split.
    """
    parts = shuffle_partitions or cpus
    return (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
