"""Taking in later deliveries of an export folder, with new, corrected and unchanged files."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import items, repeats
from cartwheel.plans import ingest, jobs
from cartwheel.schema import EVENT_COLUMNS, ITEM_COLUMNS
from cartwheel.sources import catalog, tables, text_files, versions
from cartwheel.sources.catalog import qualified

#: Property of customers: a digest of the table versions that it was made from.
MADE_FROM = "cartwheel.made_from"


def _property(spark: SparkSession, name: str, key: str) -> str | None:
    version = versions.current_version(spark, name)
    return catalog.property_of(spark, version, key) if version else None


def take_delivery(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    item_tables: str = r"item_.*",
    items_table: str = "items",
    customers: str = "customers",
) -> DataFrame:
    """Loads the new and changed files of ``folder`` and brings ``customers`` up to date.

    A file replaces the table of the earlier file of the same name. It counts as changed if its text
    differs from the one its table was loaded from. Tables of unchanged files and of files that aren't
    delivered again stay untouched, and so does the table of a file with a value that can't be typed.

    ``customers`` is then made from the tables of all event files, and ``items`` from those of all item
    files (``item_tables`` matches their table names). Both are published in one step each, and the
    customers before stay as ``customers_old``. If customers was already made from the same tables,
    nothing is published; so taking in a delivery again changes nothing, and a job that was stopped
    can be started again.

    Returns ``file_name``, ``table_name`` and ``status``: ``loaded``, ``unchanged`` or ``failed``.
    """
    found = ingest.discover(text_files.list_files(spark, folder))
    chosen = {r["file_name"]: r["table_name"] for r in found.where("picked AND valid_name").collect()}
    lines = text_files.read_lines(spark, folder, list(chosen))
    digests = jobs.text_digests(lines)
    same = {f for f, t in chosen.items() if f in digests and _property(spark, qualified(database, t), jobs.TEXT_DIGEST) == digests[f]}
    todo = {f: t for f, t in chosen.items() if f not in same}
    outcome = {f: (chosen[f], "unchanged") for f in same}
    if todo:
        outcome |= jobs.load_files(spark, lines.where(F.col("file_name").isin(list(todo))), todo, database)
    _remake_customers(spark, database, item_tables, items_table, customers)
    return spark.createDataFrame([(f, t, s) for f, (t, s) in sorted(outcome.items())], "file_name string, table_name string, status string")


def _remake_customers(spark: SparkSession, database: str | None, item_tables: str, items_table: str, customers: str) -> None:
    names = [t.name for t in spark.catalog.listTables(database or spark.catalog.currentDatabase()) if not t.isTemporary]
    files = sorted(n for n in names if _property(spark, qualified(database, n), jobs.TEXT_DIGEST))
    made_from = hashlib.sha256(",".join(versions.current_version(spark, qualified(database, n)) for n in files).encode()).hexdigest()
    target, i = qualified(database, customers), qualified(database, items_table)
    if _property(spark, target, MADE_FROM) == made_from:
        return
    events = jobs.event_tables(spark, database, files)
    if not events:
        raise jobs.MissingTable("no event table was loaded")
    parts = [spark.table(qualified(database, n)) for n in files if re.fullmatch(item_tables, n)]
    if parts:
        versions.publish(spark, tables.unite([p.select(*ITEM_COLUMNS) for p in parts]), i)
    kept = repeats.dedup_stored_events(tables.unite([spark.table(t).select(*EVENT_COLUMNS) for t in events]))
    versions.publish(
        spark, items.enrich(kept, spark.table(i)), target, backup=target + catalog.BACKUP_SUFFIX, properties={MADE_FROM: made_from}
    )
