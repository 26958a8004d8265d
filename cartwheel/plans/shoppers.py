"""Queries about what shoppers do: what they buy, how often, and which sessions are no shoppers.

Each function takes ``(spark, folder)``, where ``folder`` holds the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators import baskets, crawlers, repeats, segments
from cartwheel.plans import scenarios
from cartwheel.sources import catalog, tables, workspace


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that the same users bought, with their buyers and lift."""
    return baskets.bought_together(tables.month_events(spark, folder))


def crawler_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with more than 1,800 events within an hour, and their share of events and repeats."""
    events = tables.month_events(spark, folder)
    return crawlers.crawler_report(events, repeats.dedup_stored_events(events))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers in four groups by how often, how much and how recently they bought."""
    return segments.segment_buyers(segments.buyers(repeats.dedup_stored_events(tables.month_events(spark, folder))))


def sales_figures(enriched: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by day and by month for each category.

    A purchase counts in one day row and one month row; one without a time has no start in both.
    Rows are first added up by user, so buyers are counted exactly without a list of them.
    """
    day = F.to_date("event_time")
    periods = F.array(
        F.struct(F.lit("day").alias("period"), day.alias("start")),
        F.struct(F.lit("month").alias("period"), F.trunc(day, "month").alias("start")),
    )
    revenue = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias("revenue")
    by_user = (
        enriched.where(F.col("event_type") == "purchase")
        .groupBy(day.alias("event_time"), "category_code", "user_id")
        .agg(F.count(F.lit(1)).alias("purchases"), revenue("price"))
        .select(F.inline(periods), "category_code", "user_id", "purchases", "revenue")
        .groupBy("period", "start", "category_code", "user_id")
        .agg(F.sum("purchases").alias("purchases"), revenue("revenue"))
    )
    return by_user.groupBy("period", "start", "category_code").agg(
        F.sum("purchases").alias("purchases"), F.count("user_id").alias("buyers"), revenue("revenue")
    )


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole batch job and publishes the sales figures of its result as a table."""
    enriched = scenarios.customers_from_months(spark, folder)
    table = catalog.qualified(workspace.fresh_database(spark), "sales")
    catalog.publish(spark, sales_figures(enriched), table)
    return spark.table(table)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users put in the cart and then neither bought nor took out.

    One aggregation finds the last step of each user with each product. At equal times a purchase or
    removal comes after a cart row, and the highest price after the others.
    """
    events = repeats.dedup_stored_events(tables.month_events(spark, folder))
    steps = events.where(
        F.col("event_type").isin("cart", "remove_from_cart", "purchase")
        & F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    last = F.max(F.struct("event_time", (F.col("event_type") != "cart").alias("settled"), "price")).alias("last")
    left = steps.groupBy("user_id", "product_id").agg(last).where("NOT last.settled")
    return left.select("user_id", "product_id", F.col("last.event_time").alias("carted_at"), "last.price")


def returning_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """For each month's new buyers, how many of them bought in that month and in each later one."""
    events = repeats.dedup_stored_events(tables.month_events(spark, folder))
    bought = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    month = F.trunc(F.to_date("event_time"), "month")
    users = bought.groupBy("user_id").agg(F.min(month).alias("first_month"), F.collect_set(month).alias("months"))
    buyers = users.select("first_month", F.explode("months").alias("month")).groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("buyers"))
    # In their first month all of them bought.
    everyone = F.max("buyers").over(Window.partitionBy("first_month"))
    return buyers.withColumn("share", 100.0 * F.col("buyers") / everyone)


def price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's prices by day, with their events and those that repeat another but for the price."""
    events = tables.month_events(spark, folder)
    changed = repeats.repeats_but_for(events, "price", ["event_type", "product_id", "user_id", "user_session"])
    parts = [
        table.groupBy("product_id", F.to_date("event_time").alias("day"), "price").agg(
            (F.count(F.lit(1)) * own).alias("events"), (F.count(F.lit(1)) * (1 - own)).alias("price_repeats")
        )
        for table, own in ((events, 1), (changed, 0))
    ]
    return parts[0].unionByName(parts[1]).groupBy("product_id", "day", "price").agg(
        F.sum("events").alias("events"), F.sum("price_repeats").alias("price_repeats")
    )


CRAWLER_SESSIONS_SQL = """
WITH events AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_oct
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_nov
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_dec
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2023_jan
), marked AS (
    SELECT user_session,
           row_number() OVER w > 1 AND (event_time IS NULL AND lag(event_time) OVER w IS NOT NULL
               OR event_time - lag(event_time) OVER w <= INTERVAL 1 SECOND) AS removed
    FROM events
    WINDOW w AS (PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS LAST)
), busy AS (
    SELECT DISTINCT user_session FROM (
        SELECT user_session, event_time,
               lead(event_time, 1800) OVER (PARTITION BY user_session ORDER BY event_time) AS later
        FROM events WHERE user_session IS NOT NULL AND event_time IS NOT NULL
    ) WHERE later - event_time < INTERVAL 1 HOUR
), totals AS (SELECT count(*) AS n, count(*) FILTER (removed) AS removed FROM marked)
SELECT user_session, count(*) AS events, 100.0::DOUBLE * count(*) / any_value(t.n) AS share,
       count(*) FILTER (m.removed) AS events_removed,
       CASE WHEN any_value(t.removed) = 0 THEN 0::DOUBLE
            ELSE 100.0::DOUBLE * count(*) FILTER (m.removed) / any_value(t.removed) END AS removed_share
FROM marked m JOIN busy USING (user_session), totals t
GROUP BY user_session
"""

BOUGHT_TOGETHER_SQL = """
WITH events AS (
    SELECT event_type, product_id, user_id FROM data_2022_oct
    UNION ALL SELECT event_type, product_id, user_id FROM data_2022_nov
    UNION ALL SELECT event_type, product_id, user_id FROM data_2022_dec
    UNION ALL SELECT event_type, product_id, user_id FROM data_2023_jan
), bought AS (
    SELECT DISTINCT user_id, product_id FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS buyers_both
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT p.product_id, p.other_product_id, p.buyers_both, a.n AS buyers, b.n AS other_buyers,
       p.buyers_both * (SELECT count(DISTINCT user_id) FROM bought)::DOUBLE / (a.n * b.n::DOUBLE) AS lift
FROM pairs p JOIN buyers a ON a.product_id = p.product_id JOIN buyers b ON b.product_id = p.other_product_id
"""

CUSTOMERS_SALES_SQL = """
WITH bought AS (SELECT * FROM customers WHERE event_type = 'purchase'),
periods AS (
    SELECT 'day' AS period, event_time::DATE AS start, * FROM bought
    UNION ALL SELECT 'month', date_trunc('month', event_time)::DATE, * FROM bought
)
SELECT period, start, category_code, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM periods GROUP BY period, start, category_code
"""

ABANDONED_CARTS_SQL = """
WITH events AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_oct
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_nov
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_dec
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2023_jan
), kept AS (
    SELECT * FROM events
    WINDOW w AS (PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS LAST)
    QUALIFY row_number() OVER w = 1 OR event_time - lag(event_time) OVER w > INTERVAL 1 SECOND
        OR (event_time IS NULL AND lag(event_time) OVER w IS NULL)
), steps AS (
    SELECT *, event_time = max(event_time) OVER (PARTITION BY user_id, product_id) AS latest
    FROM kept
    WHERE event_type IN ('cart', 'remove_from_cart', 'purchase')
      AND event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT user_id, product_id, any_value(event_time) AS carted_at, max(price) AS price
FROM steps WHERE latest
GROUP BY user_id, product_id HAVING bool_and(event_type = 'cart')
"""

RETURNING_BUYERS_SQL = """
WITH events AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_oct
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_nov
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_dec
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2023_jan
), kept AS (
    SELECT * FROM events
    WINDOW w AS (PARTITION BY event_type, product_id, price, user_id, user_session ORDER BY event_time NULLS LAST)
    QUALIFY row_number() OVER w = 1 OR event_time - lag(event_time) OVER w > INTERVAL 1 SECOND
        OR (event_time IS NULL AND lag(event_time) OVER w IS NULL)
), bought AS (
    SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month FROM kept
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
), firsts AS (SELECT user_id, min(month) AS first_month FROM bought GROUP BY user_id
), sizes AS (SELECT first_month, count(*) AS n FROM firsts GROUP BY first_month)
SELECT first_month, month, count(*) AS buyers, 100.0::DOUBLE * count(*) / any_value(n) AS share
FROM bought JOIN firsts USING (user_id) JOIN sizes USING (first_month)
GROUP BY first_month, month
"""

PRICE_DRIFT_SQL = """
WITH events AS (
    SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_oct
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_nov
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2022_dec
    UNION ALL SELECT event_time, event_type, product_id, price, user_id, user_session FROM data_2023_jan
), marked AS (
    SELECT *, coalesce(price IS DISTINCT FROM lag(price) OVER w
                       AND event_time - lag(event_time) OVER w <= INTERVAL 1 SECOND, false) AS again
    FROM events
    WINDOW w AS (PARTITION BY event_type, product_id, user_id, user_session
                 ORDER BY event_time NULLS LAST, price NULLS LAST)
)
SELECT product_id, event_time::DATE AS day, price, count(*) AS events, count(*) FILTER (again) AS price_repeats
FROM marked GROUP BY ALL
"""
