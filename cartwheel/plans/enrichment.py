"""Queries that attach item attributes to the monthly events and check the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import audits, items
from cartwheel.sources import tables


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return items.enrich(tables.month_events(spark, folder), tables.items(spark, folder))


def one_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The most complete catalogue row of each product id (NULL ids form one group)."""
    return items.one_row_per_key(tables.items(spark, folder))


def left_join_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every event of the four months with its product's category and brand."""
    return _enriched(spark, folder)


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of enriched events with a category id."""
    return audits.match_rate(_enriched(spark, folder))


def enrichment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in and out of enrichment, missing item columns, and whether it passed."""
    events = tables.month_events(spark, folder)
    return audits.enrichment_report(events, items.enrich(events, tables.items(spark, folder)))


def enriched_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Five enriched events with a category, first in a total order."""
    return audits.enriched_sample(_enriched(spark, folder))


def item_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose catalogue rows disagree on category or brand."""
    return items.item_conflicts(tables.items(spark, folder))


def join_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Events that found an item row beside events that got a category."""
    events = tables.month_events(spark, folder)
    catalogue = tables.items(spark, folder)
    return audits.join_hit_rate(events, catalogue, items.enrich(events, catalogue))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids seen in events with no catalogue row, with their event counts."""
    return items.unmatched_products(tables.month_events(spark, folder), tables.items(spark, folder))


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows that carry a category id."""
    return items.with_category(tables.items(spark, folder))


# Reference SQL (DuckDB dialect, stored tables registered as views under their names).

_EVENTS_SQL = " UNION ALL ".join(
    f"SELECT event_time, event_type, product_id, price, user_id, user_session FROM {m}"
    for m in ("data_2022_oct", "data_2022_nov", "data_2022_dec", "data_2023_jan")
)

ONE_ROW_PER_KEY_SQL = """
SELECT product_id, category_id, category_code, brand FROM (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY product_id
      ORDER BY (category_id IS NULL)::INT + (category_code IS NULL)::INT + (brand IS NULL)::INT,
               category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST) AS rn
  FROM item_catalog)
WHERE rn = 1
"""

LEFT_JOIN_ITEMS_SQL = f"""
WITH e AS ({_EVENTS_SQL}), i AS ({ONE_ROW_PER_KEY_SQL})
SELECT e.event_time, e.event_type, e.product_id, e.price, e.user_id, e.user_session,
       i.category_id, i.category_code, i.brand
FROM e LEFT JOIN i ON e.product_id = i.product_id
"""

MATCH_RATE_SQL = f"""
SELECT COUNT(*) AS rows, COUNT(category_id) AS with_category,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE CAST(ROUND(CAST(COUNT(category_id) AS DECIMAL(38,10)) * 100 / COUNT(*), 2) AS DOUBLE)
       END AS match_rate
FROM ({LEFT_JOIN_ITEMS_SQL})
"""

ENRICHMENT_REPORT_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({_EVENTS_SQL})) AS rows_in, COUNT(*) AS rows_out,
       COUNT(category_id) AS with_category, CAST([] AS VARCHAR[]) AS missing_columns,
       (SELECT COUNT(*) FROM ({_EVENTS_SQL})) = COUNT(*) AND COUNT(category_id) > 0 AS passed
FROM ({LEFT_JOIN_ITEMS_SQL})
"""

ENRICHED_SAMPLE_SQL = f"""
SELECT * FROM ({LEFT_JOIN_ITEMS_SQL}) WHERE category_id IS NOT NULL
ORDER BY event_time NULLS LAST, event_type NULLS LAST, product_id NULLS LAST, price NULLS LAST,
         user_id NULLS LAST, user_session NULLS LAST, category_id NULLS LAST,
         category_code NULLS LAST, brand NULLS LAST
LIMIT 5
"""

ITEM_CONFLICTS_SQL = """
SELECT product_id, COUNT(*) AS item_rows,
       COUNT(DISTINCT (category_id, category_code, brand)) AS variants
FROM item_catalog WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING COUNT(DISTINCT (category_id, category_code, brand)) >= 2
"""

JOIN_HIT_RATE_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
m AS (SELECT COUNT(*) AS matched FROM e
      WHERE product_id IN (SELECT product_id FROM item_catalog WHERE product_id IS NOT NULL)),
r AS (SELECT COUNT(*) AS rows, COUNT(category_id) AS with_category FROM ({LEFT_JOIN_ITEMS_SQL}))
SELECT rows, matched, with_category,
       CASE WHEN rows = 0 THEN 0.0
            ELSE CAST(ROUND(CAST(matched AS DECIMAL(38,10)) * 100 / rows, 2) AS DOUBLE) END AS hit_rate,
       CASE WHEN rows = 0 THEN 0.0
            ELSE CAST(ROUND(CAST(with_category AS DECIMAL(38,10)) * 100 / rows, 2) AS DOUBLE) END AS match_rate
FROM r, m
"""

UNMATCHED_PRODUCTS_SQL = f"""
SELECT product_id, COUNT(*) AS events FROM ({_EVENTS_SQL}) e
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM item_catalog i WHERE i.product_id = e.product_id)
GROUP BY product_id
"""

FILTER_ROWS_SQL = """
SELECT product_id, category_id, category_code, brand FROM item_catalog WHERE category_id IS NOT NULL
"""

DEDUP_ENRICHED_EVENTS_SQL = f"""
WITH j AS ({LEFT_JOIN_ITEMS_SQL}),
p AS (SELECT *, LAG(event_time) OVER (
        PARTITION BY event_type, product_id, price, user_id, user_session
        ORDER BY event_time NULLS LAST) AS prev_event_time FROM j)
SELECT event_time, event_type, product_id, price, user_id, user_session,
       category_id, category_code, brand
FROM p WHERE prev_event_time IS NULL OR event_time - prev_event_time > INTERVAL 1 SECOND
"""
