"""Reading the stored tables the jobs start from.

A folder of tables holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads are lazy: Spark prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.schema import EVENT_COLUMNS, MONTH_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unite(tables: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Concatenates tables by column name, repeats included (UNION ALL).

    With ``columns`` only those columns are taken, in that order; otherwise every table must
    have the same column set.
    """
    if not tables:
        raise ValueError("nothing to unite")
    if columns is None:
        names = set(tables[0].columns)
        for t in tables[1:]:
            if set(t.columns) != names:
                raise ValueError(f"column sets differ: {sorted(names)} vs {sorted(t.columns)}")
        columns = tables[0].columns
    return reduce(DataFrame.unionByName, [t.select(*columns) for t in tables])


def month_events(
    spark: SparkSession, folder: str, months: Sequence[str] = MONTH_TABLES
) -> DataFrame:
    """The monthly event tables united, six columns, repeats kept."""
    return unite([read_table(spark, folder, m) for m in months], EVENT_COLUMNS)


def tagged_month_events(
    spark: SparkSession, folder: str, months: Sequence[str] = MONTH_TABLES
) -> DataFrame:
    """The united months with ``source_table`` and ``source_rank`` (position in ``months``)."""
    parts = [
        read_table(spark, folder, m).select(
            F.lit(m).alias("source_table"), F.lit(i).alias("source_rank"), *EVENT_COLUMNS
        )
        for i, m in enumerate(months)
    ]
    return reduce(DataFrame.unionByName, parts)


def items(spark: SparkSession, folder: str, name: str = "item_catalog") -> DataFrame:
    """The item catalogue as exported, repeats and NULL keys included."""
    return read_table(spark, folder, name)
