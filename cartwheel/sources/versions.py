"""Tables that are replaced in one step, for readers that never stop.

Each version is a table of its own in the database ``<database>__versions``. The published name is a
view of one of them. A new version is written and checked completely before the view is pointed to
it, which is a single change of the catalog: a read begun before it gives the old version, also while
the new one is there, and a read begun after it the new one. If writing or checking fails, the view
stays as it was. Versions stay until someone drops them (see ``drop_hidden``), so a long read never loses its files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources import catalog

#: Versions are kept for long and written often, so they are packed tighter than Spark does by default.
COMPRESSION = "zstd"

#: Versions written since this process started; only these may be dropped.
_written: set[str] = set()


def _split(spark: SparkSession, name: str) -> tuple[str, str]:
    database, _, table = name.rpartition(".")
    return database or spark.catalog.currentDatabase(), table


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table that ``name`` shows now; None if there is no such view."""
    if not catalog.exists(spark, name) or spark.catalog.getTable(name).tableType != "VIEW":
        return None
    rows = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return rows["View Text"].removeprefix("SELECT * FROM ")


def _put_aside(spark: SparkSession, name: str) -> str | None:
    """Gives a plain table in the place of a view a new name, which is returned."""
    if current_version(spark, name) or not catalog.exists(spark, name):
        return None
    database, table = _split(spark, name)
    aside = f"{database}.{table[:80]}_{uuid.uuid4().hex}"
    catalog.rename(spark, name, aside)
    return aside


def show(spark: SparkSession, name: str, version: str) -> None:
    """Points ``name`` to ``version``. Only ALTER VIEW does it in one step: CREATE OR REPLACE VIEW
    drops the old view first."""
    _put_aside(spark, name)
    verb = "ALTER" if current_version(spark, name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS SELECT * FROM {version}")


def new_version(spark: SparkSession, name: str) -> tuple[str, str]:
    """An unused table name for a version of ``name``, and a folder for its files."""
    database, table = _split(spark, name)
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/") + "__versions"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}__versions LOCATION '{location}'")
    version = f"{table[:80]}_{uuid.uuid4().hex}".lower()
    return f"{database}__versions.{version}", f"{location}/{version}"


def write(spark: SparkSession, df: DataFrame, name: str, properties: dict[str, str] | None = None) -> str:
    """Stores ``df`` as a version of ``name`` that isn't shown yet, and returns its table."""
    version, _ = new_version(spark, name)
    _written.add(version)
    df.write.format("parquet").option("compression", COMPRESSION).saveAsTable(version)
    if properties:
        pairs = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        spark.sql(f"ALTER TABLE {version} SET TBLPROPERTIES ({pairs})")
    return version


def drop_hidden(spark: SparkSession, names: Sequence[str]) -> list[str]:
    """Drops the versions of ``names`` that none of them shows, with their files.

    Versions that another process wrote stay, as do plain tables that were put aside; their names are
    returned, so that whoever owns them can drop them. A reader of a dropped version fails.
    """
    shown = {(current_version(spark, n) or n).replace("`", "").rpartition(".")[2].lower() for n in names}
    left = []
    for database in sorted({_split(spark, n)[0] for n in names}):
        stems = {_split(spark, n)[1][:80].lower() for n in names if _split(spark, n)[0] == database}
        for place in (database, f"{database}__versions"):
            for table in spark.catalog.listTables(place) if spark.catalog.databaseExists(place) else []:
                stem = re.fullmatch("(.+)_[0-9a-f]{32}", table.name.lower())
                if not stem or stem[1] not in stems or table.name.lower() in shown:
                    continue
                if f"{place}.{table.name}" in _written:
                    spark.sql(f"DROP TABLE {place}.{table.name} PURGE")
                else:
                    left.append(f"{place}.{table.name}")
    return left


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    check: Callable[[DataFrame], None] | None = None,
    backup: str | None = None,
    properties: dict[str, str] | None = None,
) -> str:
    """Publishes ``df``, which may read ``name``, as the new version of ``name`` and returns its table.

    ``check`` gets the stored version and raises to stop. ``backup`` names a view that then shows the
    version before. ``properties`` are set on the version. A plain table in the place of the view gets
    a new name first; only then is there a moment without ``name``.
    """
    version = write(spark, df, name, properties)
    if check is not None:
        check(spark.table(version))
    before = current_version(spark, name) or _put_aside(spark, name)
    if backup and before:
        show(spark, backup, before)
    show(spark, name, version)
    return version
