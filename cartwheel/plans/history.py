"""Customers stored by month: a new month rewrites only the months whose rows change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import repeats
from cartwheel.plans import corrections
from cartwheel.schema import EVENT_COLUMNS
from cartwheel.sources import month_partitions, versions
from cartwheel.sources.catalog import qualified


def start_history(spark: SparkSession, database: str | None, months: Sequence[str], target: str = "customers") -> str:
    """Publishes what repeat removal keeps from ``months``, stored by month; returns the version."""
    raw = reduce(DataFrame.unionByName, [spark.table(qualified(database, m)).select(*EVENT_COLUMNS) for m in months])
    return month_partitions.publish(spark, repeats.dedup_stored_events(raw), qualified(database, target))


def add_month(
    spark: SparkSession, database: str | None, month: str, events: DataFrame, months: Sequence[str], target: str = "customers"
) -> DataFrame:
    """Adds or corrects ``month`` and returns what became of each stored month.

    Late events can add rows to earlier months and take others away. Columns: ``month`` (its first date,
    NULL for events without a time), ``rows_before``, ``rows_after`` and ``rewritten``, which says
    whether any of its files changed.
    """
    name = qualified(database, target)
    before = versions.current_version(spark, name)

    def publish(rows: DataFrame, changes: DataFrame, check) -> None:
        changed = [r[0] for r in changes.select(month_partitions.month_of()).distinct().collect()]
        if changed:
            month_partitions.publish(spark, rows, name, changed, check)

    corrections.correct_month(spark, database, month, events, months, target, publish)
    old, new = (month_partitions.stored_months(spark, v) for v in (before, versions.current_version(spark, name)))
    both = old.alias("old").join(new.alias("new"), month_partitions.MONTH, "full")
    count = lambda side: F.coalesce(F.col(f"{side}.rows"), F.lit(0)).alias(f"rows_{'before' if side == 'old' else 'after'}")
    first = F.when(F.col("month") != month_partitions.NO_MONTH, F.to_date(F.concat("month", F.lit("-01"))))
    return both.select(first.alias("month"), count("old"), count("new"), (~F.col("old.files").eqNullSafe(F.col("new.files"))).alias("rewritten"))
