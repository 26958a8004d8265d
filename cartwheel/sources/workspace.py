"""Scratch space for jobs: a shared folder named by the cluster, and fresh databases in it.

The folder is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder), which on a
cluster points at shared storage that survives the loss of an executor. Only a session with
a local master and no such setting (a test or a laptop run) gets a new temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job scratch space")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-scratch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, prefix: str = "cartwheel") -> str:
    """Creates an empty database stored under the scratch root and returns its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = scratch_path(spark, name)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the scratch folder and read from there, so nothing before it runs again."""
    path = scratch_path(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
