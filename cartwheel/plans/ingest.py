"""Queries over the raw lines of an export folder: records, typing, naming and errors.

Each function takes ``(spark, folder)`` where ``folder`` holds the ``csv_lines`` table: one row
per physical line of every file of the export folder (``file_name``, ``line_no``, ``line``).
The same operators run on lines read from a real folder (see ``sources.text_files``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import casts, naming
from cartwheel.operators import csv_records
from cartwheel.schema import EVENT_COLUMNS, ITEM_COLUMNS
from cartwheel.sources import tables

LINES_TABLE = "csv_lines"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, LINES_TABLE).select("file_name", "line_no", "line")


def _csv_records(spark: SparkSession, folder: str) -> DataFrame:
    return csv_records.records(lines(spark, folder).where(naming.is_any_csv(F.col("file_name"))))


def csv_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every ``.csv``/``.CSV`` file, header included, as its field texts."""
    return _csv_records(spark, folder)


def field_values(bound: DataFrame, columns=casts.KNOWN_COLUMNS) -> DataFrame:
    """Distinct ``(column_name, raw)`` of the known columns, with typed text and ``ok``."""
    pairs = (
        bound.select(F.posexplode("header").alias("_pos", "column_name"), "fields")
        .where(F.col("column_name").isin(*columns))
        .select("column_name", F.get(F.col("fields"), F.col("_pos")).alias("raw"))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    value: Column = F.lit(None).cast("string")
    ok: Column = F.lit(None).cast("boolean")
    for c in columns:
        v, k = casts.cast_field(c, F.col("raw"))
        value = F.when(F.col("column_name") == c, casts.canonical_text(c, v)).otherwise(value)
        ok = F.when(F.col("column_name") == c, k).otherwise(ok)
    return pairs.select("column_name", "raw", value.alias("value"), ok.alias("ok"))


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct field text of the known columns, its typed value as text, and ``ok``."""
    return field_values(csv_records.data_records(_csv_records(spark, folder)))


def _parsed(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    bound = csv_records.data_records(_csv_records(spark, folder))
    values = field_values(bound, columns)
    return values.where(~casts.is_null_token(F.col("raw")))


def parse_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event time texts with the instant they name (UTC) and ``ok``."""
    df = _parsed(spark, folder, ["event_time"])
    return df.select("raw", casts.parse_time(F.col("raw")).alias("value"), "ok")


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct price texts with their two-decimal amount and ``ok``."""
    df = _parsed(spark, folder, ["price"])
    return df.select("raw", casts.parse_price(F.col("raw")).alias("value"), "ok")


def parse_integer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product, user and category id texts with their integer value and ``ok``."""
    df = _parsed(spark, folder, ["product_id", "user_id", "category_id"])
    value = F.when(
        F.col("column_name") == "product_id",
        casts.parse_integer(F.col("raw"), casts.column_type("product_id")).cast("long"),
    ).otherwise(casts.parse_integer(F.col("raw")))
    return df.select("column_name", "raw", value.alias("value"), "ok")


def canonical_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct session texts with their canonical UUID form and ``ok``."""
    df = _parsed(spark, folder, ["user_session"])
    return df.select("raw", casts.canonical_uuid(F.col("raw")).alias("value"), "ok")


def scan_typed(lines_df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed event rows of headed CSV lines: ``file_name``, six columns, extra columns as text."""
    bound = csv_records.data_records(csv_records.records(lines_df))
    return csv_records.typed_rows(bound, EVENT_COLUMNS + list(extra or []), keep=("file_name",))


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """February and March event files typed by header name, with the free-text note."""
    picked = lines(spark, folder).where(F.col("file_name").rlike(r"^data_2023_(feb|mar)_[^/]*\.csv$"))
    return scan_typed(picked, ["note"])


def csv_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of each file minus its header line."""
    return lines(spark, folder).groupBy("file_name").agg(
        (F.count(F.lit(1)) - 1).alias("csv_lines")
    )


def source_table_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's table name: the base name without its last extension."""
    files = lines(spark, folder).select("file_name").distinct()
    return files.select("file_name", naming.source_table_name(F.col("file_name")).alias("table_name"))


def discover(files: DataFrame) -> DataFrame:
    """Which files a folder load picks up and whether their table names are safe.

    ``files`` has one row per ``file_name`` (path relative to the folder).
    """
    named = files.select(
        "file_name",
        naming.source_table_name(F.col("file_name")).alias("table_name"),
        naming.is_direct_csv(F.col("file_name")).alias("picked"),
    )
    same_name = Window.partitionBy(F.lower(F.col("table_name")))
    picked_alike = F.sum(F.col("picked").cast("int")).over(same_name)
    others = picked_alike - F.col("picked").cast("int")
    return named.select(
        "file_name",
        "table_name",
        "picked",
        (naming.is_safe_table_name(F.col("table_name")) & (others == 0)).alias("valid_name"),
    )


def discover_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the export folder: table name, picked by a folder load, name valid."""
    return discover(lines(spark, folder).select("file_name").distinct())


def invalid_values(lines_df: DataFrame) -> DataFrame:
    """Fields that cannot be typed and over-long records, in files naming a known column."""
    bound = csv_records.data_records(csv_records.records(lines_df))
    known = F.arrays_overlap(
        F.col("header"), F.array(*[F.lit(c) for c in dict.fromkeys(EVENT_COLUMNS + ITEM_COLUMNS)])
    )
    return csv_records.field_errors(bound.where(known))


def invalid_event_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and records of the CSV files that cannot be typed."""
    return invalid_values(lines(spark, folder).where(naming.is_any_csv(F.col("file_name"))))
