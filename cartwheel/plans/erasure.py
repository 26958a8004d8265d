"""Erasing shoppers from every stored table, as data protection demands."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.jobs import DEDUPLICATED
from cartwheel.schema import MONTH_TABLES
from cartwheel.sources import catalog, versions
from cartwheel.sources.catalog import qualified
from cartwheel.sources.workspace import stored

ERASURE_REPORT = "table_name string, rows_before long, rows_after long, left_behind array<string>"


def sessions_of(events: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The distinct ``user_session`` texts that occur with one of the ``shoppers`` (``user_id``)."""
    own = events.where("user_session IS NOT NULL").select("user_id", "user_session").distinct()
    return own.join(shoppers, "user_id", "left_semi").select("user_session").distinct()


def without_shoppers(events: DataFrame, shoppers: DataFrame, sessions: DataFrame) -> DataFrame:
    """``events`` without the rows of ``shoppers`` and without rows of no user in one of ``sessions``.

    All other rows stay as often as they were. Rows are split by what identifies them, so the many that
    have neither a user nor a session take part in no join.
    """
    known = events.where("user_id IS NOT NULL").join(shoppers, "user_id", "left_anti")
    guests = events.where("user_id IS NULL AND user_session IS NOT NULL").join(sessions, "user_session", "left_anti")
    parts = [known, guests, events.where("user_id IS NULL AND user_session IS NULL")]
    return reduce(DataFrame.unionByName, [part.select(*events.columns) for part in parts])


def erase_shoppers(
    spark: SparkSession,
    shoppers: DataFrame,
    database: str | None = None,
    months: Sequence[str] = MONTH_TABLES,
    derived: Sequence[str] = ("customers", "customers_old"),
) -> DataFrame:
    """Erases ``shoppers`` (column ``user_id``) from the ``months`` and the tables ``derived`` from them.

    A row without a user goes too if its session occurs with one of the shoppers in any month. Whole keys
    of repeats go or stay, so ``derived`` tables equal those made anew from the remaining months.

    All tables are written before the first one is shown, so a job that stops while writing changes
    nothing and can be started again. Then older versions are dropped, as they still hold the erased rows.
    Files that another process wrote are never deleted: ``left_behind`` names the tables that hold them,
    and the erasure is complete once their owner has dropped them. Tables stored apart by month are refused.

    Returns ``table_name``, ``rows_before``, ``rows_after`` and ``left_behind``, one row per table.
    """
    names = {t: qualified(database, t) for t in [*months, *derived]}
    missing = [n for n in names.values() if not catalog.exists(spark, n)]
    if missing:
        raise ValueError(f"tables not found: {missing}")
    shown = {t: versions.current_version(spark, n) or n for t, n in names.items()}
    apart = [t for t, v in shown.items() if any(c.isPartition for c in spark.catalog.listColumns(v))]
    if apart:
        raise ValueError(f"tables stored apart by month: {apart}")
    shoppers = stored(shoppers.select("user_id").where("user_id IS NOT NULL").distinct(), "erased-shoppers")
    events = reduce(DataFrame.unionByName, [spark.table(names[m]).select("user_id", "user_session") for m in months])
    sessions = stored(sessions_of(events, shoppers), "erased-sessions")
    before = {t: spark.table(n).count() for t, n in names.items()}
    written = {}
    for table, name in names.items():
        done = catalog.property_of(spark, shown[table], DEDUPLICATED)
        kept = without_shoppers(spark.table(name), shoppers, sessions)
        written[table] = versions.write(spark, kept, name, {DEDUPLICATED: done} if done else None)
    for table, name in names.items():
        versions.show(spark, name, written[table])
    left = versions.drop_hidden(spark, list(names.values()))
    of = lambda table: [n for n in left if n.rpartition(".")[2].rpartition("_")[0] == table.lower()]
    return spark.createDataFrame([(t, before[t], spark.table(n).count(), of(t)) for t, n in names.items()], ERASURE_REPORT)
