"""Reconciliation and data-quality reports, each a small DataFrame.

Every report is computed with aggregations on the executors; nothing is collected to the
driver, and previews use Spark's top-k (``orderBy`` then ``limit``), which keeps only k rows
per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators import repeats
from cartwheel.schema import EVENT_COLUMNS, EVENT_KEY, ITEM_ATTRIBUTES, ITEM_KEY, TIME


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row: the exact number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to two decimals, 0.0 when ``whole`` is 0."""
    exact = part.cast("decimal(38,10)") * F.lit(100) / whole.cast("decimal(38,0)")
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.round(exact, 2).cast("double"))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``rows``."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def union_report(sources: Mapping[str, DataFrame], united: DataFrame) -> DataFrame:
    """Rows per source, their ``sum``, and the rows of the united table, keyed by ``source``."""
    per_source = table_counts(sources).select(F.col("table_name").alias("source"), "rows")
    total = per_source.agg(F.sum("rows").cast("long").alias("rows")).select(
        F.lit("sum").alias("source"), "rows"
    )
    result = row_count(united).select(F.lit("customers").alias("source"), "rows")
    return per_source.unionByName(total).unionByName(result)


def before_after(subject: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``subject``, ``rows_before``, ``rows_after``, ``rows_removed``."""
    b = row_count(before, "rows_before").withColumn("_j", F.lit(1))
    a = row_count(after, "rows_after").withColumn("_j", F.lit(1))
    return b.join(a, "_j").select(
        F.lit(subject).alias("subject"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def dedup_verdict(deduped: DataFrame) -> DataFrame:
    """``exact_groups``, ``near_pairs`` and ``passed`` (both zero) for deduplicated events.

    The events are read several times, so they should be stored.
    """
    deduped, _ = repeats.split_crowded(deduped)
    exact = row_count(repeats.exact_duplicate_groups(deduped), "exact_groups").withColumn(
        "_j", F.lit(1)
    )
    near = repeats.count_near_pairs(deduped).withColumn("_j", F.lit(1))
    return exact.join(near, "_j").select(
        "exact_groups",
        "near_pairs",
        ((F.col("exact_groups") == 0) & (F.col("near_pairs") == 0)).alias("passed"),
    )


PREVIEW_COLUMNS = [
    "audit",
    "rank",
    "event_time",
    "event_type",
    "product_id",
    "price",
    "user_id",
    "user_session",
    "detail",
    "total",
    "remaining",
]


def _preview(audit: str, rows: DataFrame, order: Sequence[Column], detail: str, k: int) -> DataFrame:
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    total = row_count(rows, "total").withColumn("audit", F.lit(audit))
    out = ranked.withColumn("audit", F.lit(audit)).join(total, "audit")
    return out.select(
        "audit",
        "rank",
        *EVENT_COLUMNS,
        F.col(detail).cast("decimal(20,6)").alias("detail"),
        "total",
        F.greatest(F.col("total") - k, F.lit(0)).alias("remaining"),
    )


def violation_preview(events: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` violations of each duplicate audit, with their total and the rest."""
    events, _ = repeats.split_crowded(events)
    asc = [F.col(c).asc_nulls_last() for c in EVENT_COLUMNS]
    exact = _preview(
        "exact",
        repeats.exact_duplicate_groups(events),
        [F.col("count").desc()] + asc,
        "count",
        k,
    )
    near_rows = repeats.near_duplicate_pairs(events).withColumnRenamed(
        "prev_event_time", "prev_time"
    )
    near = _preview(
        "near",
        near_rows,
        asc + [F.col("prev_time").asc_nulls_last()],
        "time_diff_seconds",
        k,
    )
    return exact.unionByName(near)


def match_rate(enriched: DataFrame, column: str = "category_id") -> DataFrame:
    """``rows``, ``with_category`` and ``match_rate`` (percent with ``column`` not NULL)."""
    agg = enriched.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.col(column)).alias("with_category")
    )
    return agg.select("rows", "with_category", percentage(F.col("with_category"), F.col("rows")).alias("match_rate"))


def enrichment_report(
    events: DataFrame, enriched: DataFrame, attributes: Sequence[str] = ITEM_ATTRIBUTES
) -> DataFrame:
    """Checks that enrichment kept every event, added the attributes and matched something."""
    missing = [a for a in attributes if a not in enriched.columns]
    rows_in = row_count(events, "rows_in").withColumn("_j", F.lit(1))
    if "category_id" in enriched.columns:
        with_cat = F.count(F.col("category_id"))
    else:
        with_cat = F.lit(0).cast("long")
    out = enriched.agg(F.count(F.lit(1)).alias("rows_out"), with_cat.alias("with_category"))
    missing_col = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    return rows_in.join(out.withColumn("_j", F.lit(1)), "_j").select(
        "rows_in",
        "rows_out",
        "with_category",
        missing_col.alias("missing_columns"),
        (
            (F.col("rows_in") == F.col("rows_out"))
            & F.lit(not missing)
            & (F.col("with_category") > 0)
        ).alias("passed"),
    )


def enriched_sample(enriched: DataFrame, k: int = 5) -> DataFrame:
    """``k`` enriched rows with a category, first in a total order of all columns."""
    order = [F.col(c).asc_nulls_last() for c in enriched.columns]
    return enriched.where(F.col("category_id").isNotNull()).orderBy(*order).limit(k)


def join_hit_rate(events: DataFrame, items: DataFrame, enriched: DataFrame) -> DataFrame:
    """Events that found any item row beside those that got a category.

    ``matched`` is computed from per-product event counts joined to the distinct catalogue
    keys, so only one row per product crosses the join.
    """
    per_product = events.where(F.col(ITEM_KEY).isNotNull()).groupBy(ITEM_KEY).agg(
        F.count(F.lit(1)).alias("_events")
    )
    keys = items.where(F.col(ITEM_KEY).isNotNull()).select(ITEM_KEY).distinct()
    matched = per_product.join(keys, ITEM_KEY, "left_semi").agg(
        F.coalesce(F.sum("_events"), F.lit(0)).cast("long").alias("matched")
    )
    rates = match_rate(enriched).select("rows", "with_category")
    return rates.withColumn("_j", F.lit(1)).join(matched.withColumn("_j", F.lit(1)), "_j").select(
        "rows",
        "matched",
        "with_category",
        percentage(F.col("matched"), F.col("rows")).alias("hit_rate"),
        percentage(F.col("with_category"), F.col("rows")).alias("match_rate"),
    )


def late_rows_by_month(tagged: DataFrame, month_start: Column, next_month_start: Column) -> DataFrame:
    """Per source table: rows inside its month, before it, after it, and with NULL time.

    ``month_start`` and ``next_month_start`` are columns of ``tagged`` giving each row's table
    month bounds as timestamps.
    """
    t = F.col(TIME)
    return tagged.groupBy("source_table").agg(
        F.count_if((t >= month_start) & (t < next_month_start)).alias("rows_in_month"),
        F.count_if(t < month_start).alias("rows_before"),
        F.count_if(t >= next_month_start).alias("rows_after"),
        F.count_if(t.isNull()).alias("rows_null_time"),
    )


def removed_by_source(tagged: DataFrame, source: str = "source_table", rank: str = "source_rank") -> DataFrame:
    """Per source: rows in, rows kept by repeat removal over all sources together, rows removed.

    Rows tied on key and time are ordered by ``rank``, so the earliest source keeps the row.
    """
    events = tagged.select(*EVENT_COLUMNS, rank, source)
    kept = repeats.dedup_events(events, EVENT_KEY, TIME, order=[rank, source])
    rows_in = tagged.groupBy(source).agg(F.count(F.lit(1)).alias("rows_in"))
    rows_kept = kept.groupBy(source).agg(F.count(F.lit(1)).alias("rows_kept"))
    return rows_in.join(rows_kept, source, "left").select(
        source,
        "rows_in",
        F.coalesce(F.col("rows_kept"), F.lit(0)).cast("long").alias("rows_kept"),
        (F.col("rows_in") - F.coalesce(F.col("rows_kept"), F.lit(0))).cast("long").alias("rows_removed"),
    )
