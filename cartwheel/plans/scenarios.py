"""Whole jobs run end to end on the stored tables, each in a fresh database.

Each function takes ``(spark, folder)``, registers the stored tables it reads in a new
database under the session's scratch folder (``spark.checkpoint.dir``), runs the job there and
returns the published rows or the job's report.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import repeats
from cartwheel.plans import history, jobs
from cartwheel.schema import EVENT_COLUMNS, MONTH_TABLES
from cartwheel.sources import catalog, jdbc, tables, workspace
from cartwheel.sources.catalog import qualified


def register_tables(
    spark: SparkSession, database: str, folder: str, names: Sequence[str], aliases: dict[str, str] | None = None
) -> None:
    """Makes stored tables of ``folder`` visible in ``database`` without copying them."""
    for n in names:
        target = (aliases or {}).get(n, n)
        spark.catalog.createTable(
            qualified(database, target), path=f"{folder.rstrip('/')}/{n}.parquet", source="parquet"
        )


def _months_db(spark: SparkSession, folder: str, with_items: bool = False) -> str:
    db = workspace.fresh_database(spark)
    register_tables(spark, db, folder, MONTH_TABLES)
    if with_items:
        register_tables(spark, db, folder, ["item_catalog"], {"item_catalog": "items"})
    return db


def union_months(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the four months as ``customers`` and returns its rows."""
    db = _months_db(spark, folder)
    jobs.union_months(spark, db)
    return spark.table(qualified(db, "customers"))


def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the deduplication job on the united months and returns its report."""
    db = _months_db(spark, folder)
    jobs.union_months(spark, db)
    return jobs.dedup_customers(spark, db)


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the enrichment job on the united months and returns the published rows."""
    db = _months_db(spark, folder, with_items=True)
    jobs.union_months(spark, db)
    jobs.enrich_events(spark, db)
    return spark.table(qualified(db, "customers"))


def customers_from_months(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job from the monthly tables; returns the final customers rows."""
    db = _months_db(spark, folder, with_items=True)
    jobs.run_from_months(spark, db)
    return spark.table(qualified(db, "customers"))


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """October replaces ``t``, November appends to it, December is ignored as ``t`` exists."""
    db = workspace.fresh_database(spark)
    t = qualified(db, "t")
    catalog.write_table(tables.read_table(spark, folder, "data_2022_oct"), t, "replace")
    catalog.write_table(tables.read_table(spark, folder, "data_2022_nov"), t, "append")
    catalog.write_table(tables.read_table(spark, folder, "data_2022_dec"), t, "ignore")
    return spark.table(t)


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites ``customers`` from a query over itself (repeats removed), keeping no backup."""
    db = _months_db(spark, folder)
    jobs.union_months(spark, db)
    c = qualified(db, "customers")
    catalog.publish(spark, repeats.dedup_stored_events(spark.table(c)), c)
    leftovers = [t for t in (c + catalog.STAGE_SUFFIX, c + catalog.BACKUP_SUFFIX) if catalog.exists(spark, t)]
    if leftovers:
        raise RuntimeError(f"tables left behind: {leftovers}")
    return spark.table(c)


def rerun_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Runs enrichment twice; both customers and its backup keep nine columns."""
    db = _months_db(spark, folder, with_items=True)
    jobs.union_months(spark, db)
    jobs.enrich_events(spark, db)
    jobs.enrich_events(spark, db)
    return catalog.column_counts(spark, [qualified(db, "customers"), qualified(db, "customers_old")])


def append_month_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicates October to December, then merges January incrementally."""
    db, _ = _with_january(spark, folder)
    return spark.table(qualified(db, "customers")).select(*EVENT_COLUMNS)


def partitioned_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which months' files are written anew when January is added to customers stored by month."""
    return _with_january(spark, folder)[1]


def _with_january(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    *earlier, last = MONTH_TABLES
    db = workspace.fresh_database(spark)
    register_tables(spark, db, folder, earlier)
    history.start_history(spark, db, earlier)
    return db, history.add_month(spark, db, last, tables.read_table(spark, folder, last), MONTH_TABLES)


def embedded_jdbc_url() -> str:
    """URL of a new in-memory Derby database, visible only inside this Spark process."""
    return f"jdbc:derby:memory:cartwheel_{uuid.uuid4().hex[:12]};create=true"


def jdbc_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the united months to a database table by URL and reads it back."""
    url = embedded_jdbc_url()
    jdbc.write_jdbc(tables.month_events(spark, folder), url, "customers", "replace")
    return jdbc.read_jdbc_parallel(spark, url, "customers", "user_id", 8).select(*EVENT_COLUMNS)


def jdbc_read_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the database copy of the months in 8 ranges of user_id between its 10th and
    90th percentiles; rows outside the bounds or with NULL user_id are read once too."""
    url = embedded_jdbc_url()
    events = tables.month_events(spark, folder)
    jdbc.write_jdbc(events, url, "customers", "replace")
    lo, hi = events.agg(F.percentile_approx("user_id", [0.1, 0.9])).first()[0] or (0, 1)
    return jdbc.read_jdbc_ranges(spark, url, "customers", "user_id", lo, hi, 8).select(*EVENT_COLUMNS)
