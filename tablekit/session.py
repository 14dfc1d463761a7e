"""Session helpers: table loading and scratch locations.

Scratch data (written tables, stream checkpoints, quarantine folders) lives under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  When that setting is
missing, a local session gets a private temporary folder; a cluster session refuses to
guess, because a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared scratch root: ``spark.checkpoint.dir``, or a temp folder in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tablekit-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the scratch root; nothing is created yet."""
    return f"{checkpoint_root(spark)}/tablekit/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A unique identifier for temporary views, tables and databases."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def scratch_database(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named database whose files live under the scratch root."""
    name = unique_name(purpose)
    location = scratch_path(spark, f"db-{purpose}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be compared with file URIs."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path
