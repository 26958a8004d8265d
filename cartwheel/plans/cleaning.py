"""Queries over the four monthly event tables: repeats, predecessors, audits and counts.

Each function takes ``(spark, folder)``, where ``folder`` holds the stored tables, and returns
a lazy DataFrame. The months are always united first and never deduplicated one by one, as
repeat chains and late rows cross month ends.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import audits, items, repeats
from cartwheel.schema import EVENT_COLUMNS, EVENT_KEY, MONTH_TABLES, TIME
from cartwheel.sources import tables, workspace


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept after removing repeats within one second over all four months."""
    return repeats.dedup_events(tables.month_events(spark, folder))


def previous_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with the time of the previous event of the same key."""
    return repeats.previous_event_time(tables.month_events(spark, folder))


def gap_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its predecessor's time and the exact gap in seconds."""
    return repeats.with_gap_seconds(tables.month_events(spark, folder))


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Events at most one second after their predecessor, with the gap."""
    pairs = repeats.near_duplicate_pairs(tables.month_events(spark, folder))
    return pairs.select("event_time", "prev_event_time", "event_type", "product_id", "time_diff_seconds")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical events occurring more than once, with their size."""
    return repeats.exact_duplicate_groups(tables.month_events(spark, folder))


def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after removing repeats, for events and for the item catalogue."""
    events = tables.month_events(spark, folder)
    catalogue = tables.items(spark, folder)
    return audits.before_after("events", events, repeats.dedup_events(events)).unionByName(
        audits.before_after("items", catalogue, items.one_row_per_key(catalogue))
    )


def dedup_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the deduplicated events: no exact groups, no pair within one second."""
    kept = repeats.dedup_stored_events(tables.month_events(spark, folder))
    return audits.dedup_verdict(workspace.stored(kept, "deduplicated"))


def violation_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five violations of each duplicate audit on the raw union, with totals."""
    return audits.violation_preview(tables.month_events(spark, folder))


def dedup_removed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each month table loses when repeats are removed over all months together."""
    return audits.removed_by_source(tables.tagged_month_events(spark, folder))


def cross_month_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate pairs whose rows sit in different month tables."""
    tagged = tables.tagged_month_events(spark, folder)
    pairs = repeats.near_pairs_across(tagged, "source_table", "source_rank")
    return pairs.select(
        "event_time",
        "prev_event_time",
        "source_table",
        "prev_source_table",
        "event_type",
        "product_id",
        "user_id",
        "time_diff_seconds",
    )


def dedup_enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats removed from enriched events, carrying the item columns through."""
    enriched = items.enrich(tables.month_events(spark, folder), tables.items(spark, folder))
    return repeats.dedup_stored_events(enriched, EVENT_KEY, TIME)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The month tables in one shape, each row labelled with its source table."""
    return tables.tagged_month_events(spark, folder).select("source_table", *EVENT_COLUMNS)


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count of each input table."""
    names = [*MONTH_TABLES, "item_catalog", "csv_lines"]
    return audits.table_counts({n: tables.read_table(spark, folder, n) for n in names})


def union_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per month table, their sum, and the rows of the united table."""
    sources = {m: tables.read_table(spark, folder, m) for m in MONTH_TABLES}
    return audits.union_report(sources, tables.unite(list(sources.values()), EVENT_COLUMNS))


_MONTHS = {name.lower(): i for i, name in enumerate(calendar.month_abbr) if name}


def month_bounds(table_name: str) -> tuple[int, int]:
    """Epoch microseconds of the first instant of ``data_YYYY_mon``'s month and of the next."""
    _, year, mon = table_name.rsplit("_", 2)
    y, m = int(year), _MONTHS[mon.lower()]
    start = datetime(y, m, 1, tzinfo=timezone.utc)
    end = datetime(y + (m == 12), m % 12 + 1, 1, tzinfo=timezone.utc)
    return int(start.timestamp()) * 1_000_000, int(end.timestamp()) * 1_000_000


def late_rows_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month table, rows inside its calendar month, before it, after it, and untimed."""
    tagged = tables.tagged_month_events(spark, folder)
    bounds = {m: month_bounds(m) for m in MONTH_TABLES}
    start = F.timestamp_micros(
        F.coalesce(*[F.when(F.col("source_table") == m, F.lit(b[0])) for m, b in bounds.items()])
    )
    end = F.timestamp_micros(
        F.coalesce(*[F.when(F.col("source_table") == m, F.lit(b[1])) for m, b in bounds.items()])
    )
    return audits.late_rows_by_month(tagged, start, end)


def utc_day(ts):
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, events of each type after repeat removal (NULL sessions form one row).

    Repeats inflate views and carts; this shows what each session really did. The grouping is
    an aggregation, so the crawler's single huge session is combined on the map side.
    """
    kept = repeats.dedup_stored_events(tables.month_events(spark, folder))
    t = F.col("event_type")
    return kept.groupBy("user_session").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(t == "remove_from_cart").alias("removals"),
        F.count_if(t == "purchase").alias("purchases"),
    )


def repeats_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows kept and rows removed per UTC day of event_time, over all months together.

    Days with many removed rows point at bursts of repeats (a crawler, a re-sent export).
    NULL-time rows are counted under a NULL day.
    """
    events = tables.month_events(spark, folder)
    rows = events.groupBy(utc_day(F.col(TIME)).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    kept = repeats.dedup_events(events).groupBy(utc_day(F.col(TIME)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows_kept")
    )
    return rows.join(kept, rows["day"].eqNullSafe(kept["day"]), "left").select(
        rows["day"],
        "rows",
        F.coalesce(F.col("rows_kept"), F.lit(0)).alias("rows_kept"),
        (F.col("rows") - F.coalesce(F.col("rows_kept"), F.lit(0))).alias("rows_removed"),
    )


# Reference SQL (DuckDB dialect, stored tables registered as views under their names). Each
# states what the query above it returns through a plain window or join, independent of the
# bucketed plan used on Spark, and serves as a check of it.

MONTHS_UNION_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS source_table, {i} AS source_rank, event_time, event_type, product_id, "
    f"price, user_id, user_session FROM {m}"
    for i, m in enumerate(MONTH_TABLES)
)

_WITH_PREV = f"""
WITH u AS ({MONTHS_UNION_SQL}),
p AS (
  SELECT *, LAG(event_time) OVER (
      PARTITION BY event_type, product_id, price, user_id, user_session
      ORDER BY event_time NULLS LAST) AS prev_event_time
  FROM u)
"""

_GAP = (
    "CAST(CAST(epoch_us(event_time) - epoch_us(prev_event_time) AS DECIMAL(20,0)) "
    "* CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6))"
)

DEDUP_EVENTS_SQL = _WITH_PREV + """
SELECT event_time, event_type, product_id, price, user_id, user_session FROM p
WHERE prev_event_time IS NULL OR event_time - prev_event_time > INTERVAL 1 SECOND
"""

PREVIOUS_EVENT_TIME_SQL = _WITH_PREV + """
SELECT event_time, event_type, product_id, price, user_id, user_session, prev_event_time FROM p
"""

GAP_SECONDS_SQL = _WITH_PREV + f"""
SELECT event_time, event_type, product_id, price, user_id, user_session, prev_event_time,
       {_GAP} AS gap_seconds
FROM p
"""

NEAR_DUPLICATE_PAIRS_SQL = _WITH_PREV + f"""
SELECT event_time, prev_event_time, event_type, product_id, {_GAP} AS time_diff_seconds
FROM p WHERE event_time - prev_event_time <= INTERVAL 1 SECOND
"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH u AS ({MONTHS_UNION_SQL})
SELECT event_type, product_id, price, user_id, user_session, event_time, COUNT(*) AS count
FROM u GROUP BY ALL HAVING COUNT(*) > 1
"""

DEDUP_REPORT_SQL = _WITH_PREV + """
SELECT 'events' AS subject, (SELECT COUNT(*) FROM u) AS rows_before,
       COUNT(*) AS rows_after, (SELECT COUNT(*) FROM u) - COUNT(*) AS rows_removed
FROM p WHERE prev_event_time IS NULL OR event_time - prev_event_time > INTERVAL 1 SECOND
UNION ALL
SELECT 'items', COUNT(*), COUNT(DISTINCT product_id) + MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END),
       COUNT(*) - COUNT(DISTINCT product_id) - MAX(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)
FROM item_catalog
"""

DEDUP_VERDICT_SQL = _WITH_PREV + f""",
d AS (SELECT event_time, event_type, product_id, price, user_id, user_session FROM p
      WHERE prev_event_time IS NULL OR event_time - prev_event_time > INTERVAL 1 SECOND),
dp AS (SELECT *, LAG(event_time) OVER (
         PARTITION BY event_type, product_id, price, user_id, user_session
         ORDER BY event_time NULLS LAST) AS prev_event_time FROM d),
e AS (SELECT COUNT(*) AS n FROM (
      SELECT event_time, event_type, product_id, price, user_id, user_session
      FROM d GROUP BY ALL HAVING COUNT(*) > 1)),
q AS (SELECT COUNT(*) AS n FROM dp WHERE event_time - prev_event_time <= INTERVAL 1 SECOND)
SELECT e.n AS exact_groups, q.n AS near_pairs, e.n = 0 AND q.n = 0 AS passed FROM e, q
"""

VIOLATION_PREVIEW_SQL = _WITH_PREV + f""",
g AS (SELECT event_time, event_type, product_id, price, user_id, user_session, COUNT(*) AS c
      FROM u GROUP BY ALL HAVING COUNT(*) > 1),
ge AS (SELECT 'exact' AS audit, CAST(ROW_NUMBER() OVER (ORDER BY c DESC, event_time NULLS LAST,
          event_type NULLS LAST, product_id NULLS LAST, price NULLS LAST, user_id NULLS LAST,
          user_session NULLS LAST) AS INTEGER) AS rank,
          event_time, event_type, product_id, price, user_id, user_session,
          CAST(c AS DECIMAL(20,6)) AS detail, COUNT(*) OVER () AS total FROM g),
n AS (SELECT *, {_GAP} AS gap FROM p WHERE event_time - prev_event_time <= INTERVAL 1 SECOND),
gn AS (SELECT 'near' AS audit, CAST(ROW_NUMBER() OVER (ORDER BY event_time NULLS LAST,
          event_type NULLS LAST, product_id NULLS LAST, price NULLS LAST, user_id NULLS LAST,
          user_session NULLS LAST, prev_event_time NULLS LAST) AS INTEGER) AS rank,
          event_time, event_type, product_id, price, user_id, user_session,
          gap AS detail, COUNT(*) OVER () AS total FROM n)
SELECT *, GREATEST(total - 5, 0) AS remaining FROM ge WHERE rank <= 5
UNION ALL
SELECT *, GREATEST(total - 5, 0) AS remaining FROM gn WHERE rank <= 5
"""

DEDUP_REMOVED_BY_MONTH_SQL = f"""
WITH u AS ({MONTHS_UNION_SQL}),
p AS (
  SELECT *, LAG(event_time) OVER (
      PARTITION BY event_type, product_id, price, user_id, user_session
      ORDER BY event_time NULLS LAST, source_rank) AS prev_event_time
  FROM u)
SELECT source_table, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE prev_event_time IS NULL
                        OR event_time - prev_event_time > INTERVAL 1 SECOND) AS rows_kept,
       COUNT(*) - COUNT(*) FILTER (WHERE prev_event_time IS NULL
                        OR event_time - prev_event_time > INTERVAL 1 SECOND) AS rows_removed
FROM p GROUP BY source_table
"""

CROSS_MONTH_REPEATS_SQL = f"""
WITH u AS ({MONTHS_UNION_SQL}),
p AS (
  SELECT *,
    LAG(event_time) OVER w AS prev_event_time,
    LAG(source_table) OVER w AS prev_source_table
  FROM u
  WINDOW w AS (PARTITION BY event_type, product_id, price, user_id, user_session
               ORDER BY event_time NULLS LAST, source_rank))
SELECT event_time, prev_event_time, source_table, prev_source_table, event_type, product_id,
       user_id, {_GAP} AS time_diff_seconds
FROM p
WHERE event_time - prev_event_time <= INTERVAL 1 SECOND AND source_table <> prev_source_table
"""

PROJECT_COLUMNS_SQL = f"""
SELECT source_table, event_time, event_type, product_id, price, user_id, user_session
FROM ({MONTHS_UNION_SQL})
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}"
    for t in [*MONTH_TABLES, "item_catalog", "csv_lines"]
)

UNION_REPORT_SQL = (
    " UNION ALL ".join(f"SELECT '{m}' AS source, COUNT(*) AS rows FROM {m}" for m in MONTH_TABLES)
    + f" UNION ALL SELECT 'sum', COUNT(*) FROM ({MONTHS_UNION_SQL})"
    + f" UNION ALL SELECT 'customers', COUNT(*) FROM ({MONTHS_UNION_SQL})"
)

LATE_ROWS_BY_MONTH_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS source_table,
       COUNT(*) FILTER (WHERE event_time >= to_timestamp({month_bounds(m)[0] // 1_000_000})
                        AND event_time < to_timestamp({month_bounds(m)[1] // 1_000_000})) AS rows_in_month,
       COUNT(*) FILTER (WHERE event_time < to_timestamp({month_bounds(m)[0] // 1_000_000})) AS rows_before,
       COUNT(*) FILTER (WHERE event_time >= to_timestamp({month_bounds(m)[1] // 1_000_000})) AS rows_after,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS rows_null_time
FROM {m}"""
    for m in MONTH_TABLES
)

SESSION_FUNNEL_SQL = _WITH_PREV + """,
d AS (SELECT * FROM p WHERE prev_event_time IS NULL OR event_time - prev_event_time > INTERVAL 1 SECOND)
SELECT user_session, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'cart') AS carts,
       COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM d GROUP BY user_session
"""

REPEATS_BY_DAY_SQL = _WITH_PREV + """,
r AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(*) AS rows FROM u GROUP BY 1),
k AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(*) AS rows_kept FROM p
      WHERE prev_event_time IS NULL OR event_time - prev_event_time > INTERVAL 1 SECOND GROUP BY 1)
SELECT r.day, r.rows, COALESCE(k.rows_kept, 0) AS rows_kept, r.rows - COALESCE(k.rows_kept, 0) AS rows_removed
FROM r LEFT JOIN k ON r.day IS NOT DISTINCT FROM k.day
"""
