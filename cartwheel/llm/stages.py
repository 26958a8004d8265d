"""Intermediate tables of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartwheel.sources.workspace import scratch_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared scratch folder and read from there.

    What follows starts from the files, also after an executor was lost, and nothing before
    them runs twice.
    """
    spark = table.sparkSession
    path = scratch_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
