"""Batch jobs that load, unite, clean, enrich and publish catalog tables.

Every job works inside one database of the session catalog and returns its report as a small
DataFrame. Jobs raise instead of publishing a bad result: readers see new content only after a
complete, checked write, and never miss a table (see ``sources.versions``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.functions import casts
from cartwheel.operators import audits, csv_records, items, repeats
from cartwheel.plans import ingest
from cartwheel.schema import EVENT_COLUMNS, ITEM_COLUMNS, ITEM_KEY, MONTH_TABLES
from cartwheel.sources import catalog, text_files, versions, workspace
from cartwheel.sources.catalog import qualified


class LoadError(RuntimeError):
    """Some files could not be loaded; ``report`` still lists every file's outcome."""

    def __init__(self, failed: Sequence[str], report: DataFrame):
        super().__init__(f"files not loaded: {', '.join(sorted(failed))}")
        self.failed = list(failed)
        self.report = report


class MissingTable(RuntimeError):
    """A job's input table does not exist; nothing was changed."""


def _require(spark: SparkSession, tables: Sequence[str]) -> None:
    missing = [t for t in tables if not catalog.exists(spark, t)]
    if missing:
        raise MissingTable(f"missing tables: {', '.join(missing)}")


def _settled(report: DataFrame) -> DataFrame:
    """A report of a few rows, computed now: its tables may be replaced before it is read."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


# ---------------------------------------------------------------- loading CSV files


@dataclass
class _Staged:
    """Typed records of many files written once, partitioned by table name."""

    path: str
    headers: dict[str, list[str]] = field(default_factory=dict)
    failed: list[str] = field(default_factory=list)
    schema: StructType | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def _stage_files(spark: SparkSession, lines: DataFrame, tables_by_file: dict[str, str]) -> _Staged:
    """Parses and types all files in one pass and stores the rows of the files that typed.

    Files whose fields fail to type (or that have no header at all) are listed as failed and
    contribute no row. The stored rows carry every known column typed plus the raw fields, so
    each file's table can later take its own header's columns.
    """
    staged = _Staged(workspace.scratch_path(spark, "typed"))
    # Records feed three jobs below; checkpointing them (to the shared checkpoint folder)
    # parses each file once and keeps the later plans small.
    recs = csv_records.records(lines).checkpoint()
    heads = csv_records.headers(recs).select("file_name", "header").collect()
    staged.headers = {r["file_name"]: list(r["header"]) for r in heads}
    bound = csv_records.data_records(recs)
    known = F.arrays_overlap(
        F.col("header"), F.array(*[F.lit(c) for c in dict.fromkeys(EVENT_COLUMNS + ITEM_COLUMNS)])
    )
    bad = csv_records.field_errors(bound.where(known)).select("file_name").distinct().collect()
    staged.failed = sorted(
        {r["file_name"] for r in bad} | (set(tables_by_file) - set(staged.headers))
    )
    good = [f for f in tables_by_file if f not in staged.failed]
    names = spark.createDataFrame([(f, tables_by_file[f]) for f in good], "file_name string, table_name string")
    typed = csv_records.typed_rows(bound, casts.KNOWN_COLUMNS, keep=("file_name", "fields"))
    # One row per file: the names table is as small as the folder listing.
    out = typed.join(F.broadcast(names), "file_name").drop("file_name")
    out.write.mode("overwrite").partitionBy("table_name").parquet(staged.path)
    staged.schema = out.schema
    return staged


def _file_rows(spark: SparkSession, staged: _Staged, table_name: str, header: list[str]) -> DataFrame:
    """The typed rows of one staged file, in its header's column order."""
    rows = staged.read(spark).where(F.col("table_name") == table_name)
    cols = []
    for i, c in enumerate(header):
        if c in casts.KNOWN_COLUMNS:
            cols.append(F.col(c))
        else:
            raw = F.get(F.col("fields"), F.lit(i))
            cols.append(F.when(casts.is_null_token(raw), F.lit(None)).otherwise(raw).cast("string").alias(c))
    return rows.select(*cols)


#: Property of a file's table: a digest of the text that it was loaded from.
TEXT_DIGEST = "cartwheel.text"


def text_digests(lines: DataFrame) -> dict[str, str]:
    """A digest of each file's numbered lines, one short text per file."""
    of_line = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    found = lines.groupBy("file_name").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(of_line)).alias("digest"))
    return {r["file_name"]: r["digest"] for r in found.collect()}


LOAD_REPORT = "table_name string, status string, csv_lines bigint, table_rows bigint, file_name string"


def _load_report(spark: SparkSession, lines: DataFrame, outcome: dict[str, tuple[str, str]], database: str | None) -> DataFrame:
    """``table_name``, ``status``, ``csv_lines``, ``table_rows`` for each considered file."""
    line_counts = lines.groupBy("file_name").agg((F.count(F.lit(1)) - 1).alias("csv_lines"))
    rows = [(f, t, s) for f, (t, s) in outcome.items()]
    status = spark.createDataFrame(rows, "file_name string, table_name string, status string")
    counted = [
        spark.table(qualified(database, t)).agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(t).alias("table_name"), "table_rows"
        )
        for _, (t, s) in outcome.items()
        if s != "failed"
    ]
    report = status.join(line_counts, "file_name", "left").withColumn(
        "csv_lines", F.coalesce(F.col("csv_lines"), F.lit(-1)).cast("long")
    )
    if counted:
        report = report.join(reduce(DataFrame.unionByName, counted), "table_name", "left")
    else:
        report = report.withColumn("table_rows", F.lit(None).cast("long"))
    return _settled(report.select("table_name", "status", "csv_lines", "table_rows", "file_name"))


def load_files(
    spark: SparkSession, lines: DataFrame, todo: dict[str, str], database: str | None = None
) -> dict[str, tuple[str, str]]:
    """Publishes each file of ``todo`` (file to table name) whose values can all be typed.

    Returns the table and ``loaded`` or ``failed`` for each file; a failed one changes nothing.
    """
    staged, digests, outcome = _stage_files(spark, lines, todo), text_digests(lines), {}
    for f, t in todo.items():
        if f not in staged.failed:
            rows = _file_rows(spark, staged, t, staged.headers[f])
            versions.publish(spark, rows, qualified(database, t), properties={TEXT_DIGEST: digests[f]})
        outcome[f] = (t, "failed" if f in staged.failed else "loaded")
    return outcome


def load_directory(
    spark: SparkSession, folder: str, database: str | None = None, fail_on_error: bool = True
) -> DataFrame:
    """Loads each CSV file lying directly in ``folder`` into its own typed table.

    Picks files ending in lower-case ``.csv`` with a valid, case-unique table name (the file
    name without extension); skips those whose table exists. Known columns are typed; other
    columns keep their text after NULL-token mapping. A file with a value that cannot be typed
    gets no table at all; the others still load, then ``LoadError`` is raised (carrying the
    report) when ``fail_on_error``. Returns ``table_name, status, csv_lines, table_rows,
    file_name``, status being ``loaded``, ``skipped`` or ``failed``.
    """
    found = ingest.discover(text_files.list_files(spark, folder))
    chosen = found.where(F.col("picked") & F.col("valid_name")).select("file_name", "table_name").collect()
    outcome: dict[str, tuple[str, str]] = {}
    todo: dict[str, str] = {}
    for r in chosen:
        if catalog.exists(spark, qualified(database, r["table_name"])):
            outcome[r["file_name"]] = (r["table_name"], "skipped")
        else:
            todo[r["file_name"]] = r["table_name"]
    lines = text_files.read_lines(spark, folder, [r["file_name"] for r in chosen])
    if todo:
        outcome |= load_files(spark, lines.where(F.col("file_name").isin(list(todo))), todo, database)
    report = _load_report(spark, lines, outcome, database) if outcome else spark.createDataFrame(
        [], LOAD_REPORT
    )
    failed = [f for f, (_, s) in outcome.items() if s == "failed"]
    if failed and fail_on_error:
        raise LoadError(failed, report)
    return report


def load_events(spark: SparkSession, folder: str, file_name: str, database: str | None = None) -> DataFrame:
    """Loads one event file into a table named after it, always replacing that table.

    The new table is published only after a complete write; a file with a value that cannot
    be typed raises ``LoadError`` and leaves any existing table untouched. Returns the load
    report row of the file.
    """
    table = naming_of(file_name)
    lines = text_files.read_lines(spark, folder, [file_name])
    staged = _stage_files(spark, lines, {file_name: table})
    outcome = {file_name: (table, "failed" if file_name in staged.failed else "loaded")}
    if file_name not in staged.failed:
        rows = _file_rows(spark, staged, table, staged.headers[file_name]).select(*EVENT_COLUMNS)
        versions.publish(spark, rows, qualified(database, table))
    report = _load_report(spark, lines, outcome, database)
    if file_name in staged.failed:
        raise LoadError([file_name], report)
    return report


def naming_of(file_name: str) -> str:
    """Table name of a file: base name without its last extension."""
    base = file_name.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[0] if "." in base else base


def load_items(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    pattern: str = r"^item_[^/]*\.csv$",
    table: str = "items",
    fail_on_error: bool = True,
) -> DataFrame:
    """Loads the item files matching ``pattern`` into ``table`` unless it already exists.

    Every record becomes a row, repeats and NULL attributes included; ids such as ``5.0`` load
    as 5 and 19-digit category ids keep every digit. A file with a value that cannot be typed
    stops the load with ``LoadError`` before anything is published; without ``fail_on_error``
    it is reported as failed and the other files load. Returns the load report.
    """
    target = qualified(database, table)
    found = text_files.list_files(spark, folder).where(F.col("file_name").rlike(pattern))
    files = [r["file_name"] for r in found.collect()]
    lines = text_files.read_lines(spark, folder, files)
    if catalog.exists(spark, target):
        outcome = {f: (table, "skipped") for f in files}
        return _load_report(spark, lines, outcome, database)
    staged = _stage_files(spark, lines, {f: table for f in files})
    outcome = {f: (table, "failed" if f in staged.failed else "loaded") for f in files}
    if staged.failed and fail_on_error:
        raise LoadError(staged.failed, _load_report(spark, lines, {f: (table, "failed") for f in staged.failed}, database))
    if len(staged.failed) < len(files):
        versions.publish(spark, staged.read(spark).select(*ITEM_COLUMNS), target)
    return _load_report(spark, lines, outcome, database)


# ---------------------------------------------------------------- customers jobs


def union_months(
    spark: SparkSession,
    database: str | None = None,
    months: Sequence[str] = MONTH_TABLES,
    target: str = "customers",
) -> DataFrame:
    """Publishes ``target`` as the union of the month tables (by name, repeats kept).

    All month tables must exist before ``target`` is touched. Returns the union report: rows
    per month, their sum, and the rows published.
    """
    names = [qualified(database, m) for m in months]
    _require(spark, names)
    sources = {m: spark.table(n) for m, n in zip(months, names)}
    target_name = qualified(database, target)
    versions.publish(spark, reduce(DataFrame.unionByName, [s.select(*EVENT_COLUMNS) for s in sources.values()]), target_name)
    return _settled(audits.union_report(sources, spark.table(target_name)))


def _dedup_report(before: int, published: DataFrame) -> DataFrame:
    verdict = audits.dedup_verdict(published).withColumn("_j", F.lit(1))
    rows = audits.row_count(published, "rows_after").withColumn("_j", F.lit(1))
    report = verdict.join(rows, "_j").select(
        F.lit(before).cast("long").alias("rows_before"),
        "rows_after",
        (F.lit(before) - F.col("rows_after")).cast("long").alias("rows_removed"),
        "exact_groups",
        "near_pairs",
        "passed",
    )
    return _settled(report)


DEDUPLICATED = "cartwheel.deduplicated"


def dedup_customers(
    spark: SparkSession, database: str | None = None, table: str = "customers", resume: bool = False
) -> DataFrame:
    """Replaces ``table`` by its rows without repeats, then audits the published table.

    Restores an interrupted earlier swap first. With ``resume`` the job does nothing but the
    audit when the table was already published by this job (so restarting a finished job
    changes nothing); rerunning on NULL-time rows would otherwise drop one more of each key.
    Returns ``rows_before, rows_after, rows_removed, exact_groups, near_pairs, passed``.
    """
    name = qualified(database, table)
    catalog.recover(spark, name)
    _require(spark, [name])
    if resume and catalog.property_of(spark, versions.current_version(spark, name) or name, DEDUPLICATED) == "true":
        published = spark.table(name)
        return _dedup_report(published.count(), published)
    before = spark.table(name).count()
    deduped = repeats.dedup_stored_events(spark.table(name).select(*EVENT_COLUMNS))
    versions.publish(spark, deduped, name, properties={DEDUPLICATED: "true"})
    return _dedup_report(before, spark.table(name))


def _same_count(expected: int):
    def check(stage: DataFrame) -> None:
        got = stage.count()
        if got != expected:
            raise catalog.CheckFailed(f"enrichment changed the row count: {expected} -> {got}")

    return check


def enrich_events(
    spark: SparkSession,
    database: str | None = None,
    customers: str = "customers",
    items_table: str = "items",
) -> DataFrame:
    """Publishes ``customers`` enriched with item attributes, keeping the old one as backup.

    Stops without changes when either table is missing. Only the six event columns are taken
    from ``customers``, so a rerun refreshes the attributes. The staged result must have as
    many rows as ``customers`` before it is published. Returns the match rate report with the
    number of item rows (``item_rows``) and of products among them (``item_products``).
    """
    c, i = qualified(database, customers), qualified(database, items_table)
    catalog.recover(spark, c)
    _require(spark, [c, i])
    events = spark.table(c).select(*EVENT_COLUMNS)
    before = events.count()
    versions.publish(spark, items.enrich(events, spark.table(i)), c, _same_count(before), c + catalog.BACKUP_SUFFIX)
    catalogue = spark.table(i).agg(F.count("*").alias("item_rows"), F.count_distinct("product_id").alias("item_products"))
    return _settled(audits.match_rate(spark.table(c)).crossJoin(catalogue))


def refresh_items(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    pattern: str = r"^item_[^/]*\.csv$",
    items_table: str = "items",
    customers: str = "customers",
) -> dict[str, DataFrame]:
    """Takes in new item files, then gives every row of ``customers`` its product's current item.

    A product in the accepted files (NULL counts as one) is from then on described by their rows
    alone; other products keep theirs. A file with a value that can't be typed is reported and left
    out whole. ``customers`` keeps its rows and event columns, and its version before stays as
    ``customers_old``. Taking in the same files again changes nothing.

    Returns ``load`` (the load report) and ``items`` (``item_rows`` and ``item_products`` afterwards).
    """
    i = qualified(database, items_table)
    _require(spark, [i, qualified(database, customers)])
    names = text_files.list_files(spark, folder).where(F.col("file_name").rlike(pattern)).collect()
    files = {r["file_name"]: items_table for r in names}
    lines = text_files.read_lines(spark, folder, list(files))
    outcome = {}
    if files:
        staged = _stage_files(spark, lines, files)
        outcome = {f: (items_table, "failed" if f in staged.failed else "loaded") for f in files}
        if len(staged.failed) < len(files):
            delivered = staged.read(spark).select(*ITEM_COLUMNS)
            products = delivered.select(F.col(ITEM_KEY).alias("_delivered")).distinct()
            others = spark.table(i).select(*ITEM_COLUMNS).join(products, F.col(ITEM_KEY).eqNullSafe(F.col("_delivered")), "left_anti")
            versions.publish(spark, others.unionByName(delivered), i)
    report = enrich_events(spark, database, customers, items_table)
    load = _load_report(spark, lines, outcome, database) if outcome else spark.createDataFrame([], LOAD_REPORT)
    return {"load": load, "items": report.select("item_rows", "item_products")}


def run_from_months(spark: SparkSession, database: str | None = None, items_table: str = "items") -> dict[str, DataFrame]:
    """Union, repeat removal and enrichment, publishing ``customers`` after each stage.

    Afterwards ``customers`` holds the enriched rows and ``customers_old`` the deduplicated
    ones. Returns the reports of the three stages and the enrichment audit.
    """
    reports = {"union": union_months(spark, database)}
    reports["dedup"] = dedup_customers(spark, database)
    reports["enrich"] = enrich_events(spark, database, items_table=items_table)
    deduped = spark.table(qualified(database, "customers" + catalog.BACKUP_SUFFIX))
    reports["enrichment_audit"] = _settled(audits.enrichment_report(deduped, spark.table(qualified(database, "customers"))))
    return reports


def event_tables(spark: SparkSession, database: str | None, names: Sequence[str]) -> list[str]:
    """The tables among ``names`` whose columns include the six event columns."""
    out = []
    for n in names:
        t = qualified(database, n)
        if catalog.exists(spark, t) and set(EVENT_COLUMNS) <= set(spark.table(t).columns):
            out.append(t)
    return out


def run_from_csv(spark: SparkSession, folder: str, database: str | None = None) -> dict[str, DataFrame]:
    """Loads an export folder and its item files, then unites, deduplicates and enriches.

    Failed files are reported and do not stop the others. The event tables are the loaded
    tables holding the six event columns; their union is published as ``customers``.
    """
    try:
        loads = load_directory(spark, folder, database, fail_on_error=False)
    except LoadError as err:
        loads = err.report
    reports = {"load": loads, "items": load_items(spark, folder, database, fail_on_error=False)}
    loaded = [r["table_name"] for r in loads.where(F.col("status") != "failed").collect()]
    tables = event_tables(spark, database, loaded)
    if not tables:
        raise MissingTable("no event table was loaded")
    united = reduce(DataFrame.unionByName, [spark.table(t).select(*EVENT_COLUMNS) for t in tables])
    target = qualified(database, "customers")
    versions.publish(spark, united, target)
    reports["union"] = _settled(audits.row_count(spark.table(target), "rows"))
    reports["dedup"] = dedup_customers(spark, database)
    reports["enrich"] = enrich_events(spark, database)
    return reports
