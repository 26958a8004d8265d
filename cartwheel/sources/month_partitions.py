"""Event tables stored apart by month, of which only the months that change are written again.

A version of the table (see ``sources.versions``) is a list of folders, one for each month. A new
version takes over the folders of unchanged months and adds new ones for the others, so readers see all
months change in one step and no file that an older version uses is ever touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import repeats
from cartwheel.schema import EVENT_COLUMNS, TIME
from cartwheel.sources import versions

MONTH = "month"
SESSION = "user_session"
#: The month of events without a time.
NO_MONTH = "none"


def month_of(time: str | Column = TIME) -> Column:
    """``2022-11`` for a time in November 2022, in the session's time zone."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit(NO_MONTH))


def folders(spark: SparkSession, version: str) -> dict[str, str]:
    """Where each month of a version lies."""
    out = {}
    for row in spark.sql(f"SHOW PARTITIONS {version}").collect():
        month = row["partition"].split("=", 1)[1]
        details = spark.sql(f"DESCRIBE TABLE EXTENDED {version} PARTITION ({MONTH} = '{month}')").collect()
        out[month] = next(r["data_type"] for r in details if r["col_name"] == "Location")
    return out


def publish(
    spark: SparkSession,
    events: DataFrame,
    name: str,
    changed: Sequence[str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> str:
    """Publishes ``events``, which may read ``name``, by month, and returns the version.

    With ``changed`` only those months are taken from ``events``; all others stay as they are. The
    events carry their month as one more column, so a filter on it opens only its folder.
    """
    version, folder = versions.new_version(spark, name)
    rows = events.select(*EVENT_COLUMNS, month_of().alias(MONTH))
    before = {} if changed is None else folders(spark, versions.current_version(spark, name))
    if changed is not None:
        rows = rows.where(F.col(MONTH).isin(list(changed)))
    # Rebalancing gives each month files of a good size, also if one month has most rows.
    dealt = rows.withColumn(SESSION, repeats.packed(rows, SESSION)).hint("rebalance", MONTH)
    dealt = dealt.withColumn(SESSION, repeats.unpacked(rows, SESSION, SESSION))
    dealt.write.option("compression", versions.COMPRESSION).partitionBy(MONTH).parquet(folder)
    written = [r[MONTH] for r in spark.read.schema(rows.schema).parquet(folder).select(MONTH).distinct().collect()]
    places = {m: p for m, p in before.items() if m not in changed} | {m: f"{folder}/{MONTH}={m}" for m in written}
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{folder}'")
    if places:
        spark.sql(f"ALTER TABLE {version} ADD " + " ".join(f"PARTITION ({MONTH} = '{m}') LOCATION '{p}'" for m, p in places.items()))
    if check is not None:
        check(spark.table(version))
    versions.show(spark, name, version)
    return version


def stored_months(spark: SparkSession, version: str) -> DataFrame:
    """``month``, its ``rows`` and its ``files`` (path, size and time of each)."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    by_file = spark.table(version).select(MONTH, file.alias("file")).groupBy(MONTH, "file").agg(F.count(F.lit(1)).alias("rows"))
    return by_file.groupBy(MONTH).agg(F.sum("rows").alias("rows"), F.sort_array(F.collect_list("file")).alias("files"))
