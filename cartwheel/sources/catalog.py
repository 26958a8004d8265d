"""Catalog tables: plain writes and safe replacement of a table by a new version.

Spark's built-in catalog has no multi-statement transaction and cannot overwrite a table that
the writing query reads. ``publish`` therefore writes the new content completely to a staging
table, checks it, and only then swaps names:

1. drop a leftover stage; write the stage in full; run the check on the stored stage;
2. drop the older backup ``<name>_old``;
3. rename the live table to ``<name>_old``;
4. rename the stage to ``<name>``;
5. drop ``<name>_old`` unless a backup is wanted.

A reader sees the complete old or the complete new table, or, between steps 3 and 4, no
table. A job stopped between those steps is repaired by ``recover``, which every publishing
job runs first: it restores ``<name>_old`` when ``<name>`` is missing and drops the stage.
One writer per table is assumed.

``<name>_old`` and ``<name>_stage`` belong to ``<name>``. Tables named after files can have such names
themselves, so files are loaded with ``sources.versions``, which needs no names beside a table's own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODES = {"replace": "overwrite", "append": "append", "ignore": "ignore"}
STAGE_SUFFIX = "_stage"
BACKUP_SUFFIX = "_old"


def qualified(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


def exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _kind(spark: SparkSession, table: str) -> str:
    """VIEW for the tables of ``sources.versions``, which SQL drops and renames with words of their own."""
    return "VIEW" if exists(spark, table) and spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"


def drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP {_kind(spark, table)} IF EXISTS {table}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    spark.sql(f"ALTER {_kind(spark, source)} {source} RENAME TO {target}")


def write_table(df: DataFrame, table: str, mode: str = "replace") -> None:
    """Stores ``df`` as ``table``: ``replace`` overwrites, ``append`` adds rows, ``ignore``
    writes only when the table does not exist yet."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    df.write.mode(MODES[mode]).format("parquet").saveAsTable(table)


def recover(spark: SparkSession, table: str) -> bool:
    """Repairs a swap stopped half way; returns True when the backup was restored."""
    stage, backup = table + STAGE_SUFFIX, table + BACKUP_SUFFIX
    restored = False
    if not exists(spark, table) and exists(spark, backup):
        rename(spark, backup, table)
        restored = True
    drop(spark, stage)
    return restored


class CheckFailed(RuntimeError):
    """The staged content failed its check; nothing was published."""


def publish(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    keep_backup: bool = False,
    check: Callable[[DataFrame], None] | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Replaces ``table`` by ``df`` through a complete staged write and two renames.

    ``df`` may read ``table`` itself. ``check`` receives the stored stage and raises to stop
    the swap; the live table is then untouched and the stage is dropped. ``properties`` are
    set on the new table (they travel with it through the renames).
    """
    stage, backup = table + STAGE_SUFFIX, table + BACKUP_SUFFIX
    recover(spark, table)
    df.write.mode("overwrite").format("parquet").saveAsTable(stage)
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {stage} SET TBLPROPERTIES ({props})")
    if check is not None:
        try:
            check(spark.table(stage))
        except Exception:
            drop(spark, stage)
            raise
    drop(spark, backup)
    if exists(spark, table):
        rename(spark, table, backup)
    rename(spark, stage, table)
    if not keep_backup:
        drop(spark, backup)


def column_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``table_name``, ``rows`` and ``column_count`` of existing tables (names unqualified)."""
    parts = [
        spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t.split(".")[-1]).alias("table_name"),
            "rows",
            F.lit(len(spark.table(t).columns)).cast("int").alias("column_count"),
        )
        for t in tables
        if exists(spark, t)
    ]
    return reduce(DataFrame.unionByName, parts)


def property_of(spark: SparkSession, table: str, key: str) -> str | None:
    """A table property's value, or None when the table or the property is absent."""
    if not exists(spark, table):
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row["key"] == key:
            return row["value"]
    return None
