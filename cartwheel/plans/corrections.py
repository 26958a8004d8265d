"""A month is exported again: withdraw what its rows changed in a deduplicated table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import repeats
from cartwheel.schema import EVENT_COLUMNS, EVENT_KEY
from cartwheel.sources import catalog, versions, workspace
from cartwheel.sources.catalog import qualified


def changed_rows(before: DataFrame, after: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Distinct rows that ``before`` and ``after`` hold in different numbers.

    Adds ``change`` (``added`` or ``removed``) and ``copies``, the size of the difference. Both sides
    are counted in one aggregation, so a large group of copies is one row for each task.
    """
    signed = [
        table.select(*[repeats.packed(table, c).alias(c) for c in columns], F.lit(sign).cast("long").alias("_sign"))
        for table, sign in ((before, -1), (after, 1))
    ]
    difference = signed[0].unionByName(signed[1]).groupBy(*columns).agg(F.sum("_sign").alias("_sign")).where("_sign != 0")
    change = F.when(F.col("_sign") > 0, "added").otherwise("removed")
    return difference.select(change.alias("change"), *[repeats.unpacked(after, c, c) for c in columns], F.abs("_sign").alias("copies"))


def _of_keys(events: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Events whose key is (``left_semi``) or isn't (``left_anti``) among ``keys``, NULLs being equal.

    Only events that share a mark with one of the keys take part in the join.
    """
    near, others = repeats.split_marked(events, keys.select(F.hash(*EVENT_KEY).alias("_hash")))
    same: list[Column] = [F.col(f"e.{c}").eqNullSafe(F.col(f"k.{c}")) for c in EVENT_KEY]
    joined = near.alias("e").join(keys.alias("k"), reduce(lambda a, b: a & b, same), how)
    return joined if how == "left_semi" else joined.unionByName(others)


def _law(expected: int):
    def check(stage: DataFrame) -> None:
        rows = stage.count()
        if rows != expected:
            raise catalog.CheckFailed(f"{rows} rows after the correction, expected {expected}")

    return check


Publisher = Callable[[DataFrame, DataFrame, Callable[[DataFrame], None]], None]


def correct_month(
    spark: SparkSession,
    database: str | None,
    month: str,
    corrected: DataFrame,
    months: Sequence[str],
    target: str = "customers",
    publisher: Publisher | None = None,
) -> DataFrame:
    """Replaces the table ``month`` by ``corrected`` and brings the deduplicated ``target`` up to date.

    ``target`` then holds what repeat removal keeps from all ``months``. Whether a row is kept depends
    only on rows with its key, so only keys whose rows differ between the two exports are worked out
    again, from the raw rows of all months: rows of other months can come back or go. A month that
    doesn't exist yet is a new one.

    Returns the changes of ``target``, one row for each distinct event whose number of copies differs
    (see ``changed_rows``). Nothing is published unless the rows before, plus those added, less those
    removed, equal the rows after. The month is replaced last: a job stopped before that can run again.
    ``publisher`` gets the new rows, the changes and the check, if ``target`` isn't to be written whole.
    """
    name, table = qualified(database, target), qualified(database, month)
    corrected = workspace.stored(corrected.select(*EVENT_COLUMNS), "corrected")
    current = spark.table(name)
    old = spark.table(table) if catalog.exists(spark, table) else corrected.limit(0)
    keys = workspace.stored(changed_rows(old, corrected).select(*EVENT_KEY), "changed-keys")
    others = [spark.table(qualified(database, m)).select(*EVENT_COLUMNS) for m in months if m != month]
    raw = reduce(DataFrame.unionByName, [_of_keys(events, keys, "left_semi") for events in [*others, corrected]])
    again = workspace.stored(repeats.dedup_events(raw), "recomputed")
    changes = workspace.stored(changed_rows(_of_keys(current, keys, "left_semi"), again), "changes")
    signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    check = _law(current.count() + changes.agg(F.coalesce(F.sum(signed), F.lit(0))).first()[0])
    rows = _of_keys(current, keys, "left_anti").unionByName(again, allowMissingColumns=True)
    if publisher:
        publisher(rows, changes, check)
    else:
        versions.publish(spark, rows, name, check)
    versions.publish(spark, corrected, table)
    return changes


def correction_report(changes: DataFrame) -> DataFrame:
    """One row: copies of events added and removed."""
    copies = lambda change: F.coalesce(F.sum(F.when(F.col("change") == change, F.col("copies"))), F.lit(0))
    return changes.agg(copies("added").alias("rows_added"), copies("removed").alias("rows_removed"))
