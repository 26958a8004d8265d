"""Quick estimates before a full run: share of repeats to remove, and the match rate.

``removed_share`` samples whole keys (all rows of a sampled key, across every month, so chains
over month ends stay intact) by a hash of the key, the same fraction of them at every size.
Keys heavy enough to sway the estimate (a crawler session) are found in a small row sample and
always taken in full; the rest are weighted by the inverse of the fraction taken.

``match_rate`` needs no sample: it joins per-product event counts, not events, to the reduced
catalogue, so one row per product crosses the join and the hottest product is weighted by its
true share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import audits, items, repeats
from cartwheel.schema import EVENT_KEY, ITEM_KEY
from cartwheel.sources import tables

HASH_RANGE = 1 << 40


def removed_share(
    events: DataFrame,
    fraction: float = 0.25,
    heavy_share: float = 0.0005,
    probe: float = 0.05,
    seed: int = 7,
) -> DataFrame:
    """One row, ``removed_share``: estimated percentage of rows that repeat removal drops.

    ``fraction`` of the keys is looked at; a fraction too small to select any is an error.
    """
    cut = round(fraction * HASH_RANGE)
    if not 0 < cut <= HASH_RANGE:
        raise ValueError(f"fraction {fraction} selects no keys or more than all")
    keyed = events.withColumn("_h", F.pmod(F.xxhash64(*[F.col(c) for c in EVENT_KEY]), F.lit(HASH_RANGE)))
    threshold = max(2, int(heavy_share * events.count() * probe))
    # A key seen `threshold` times in the probe holds about `heavy_share` of all rows, so
    # at most 1/heavy_share such keys exist: the list's size is bounded.
    heavy = (
        keyed.sample(fraction=probe, seed=seed)
        .groupBy("_h")
        .count()
        .where(F.col("count") >= threshold)
        .select("_h", F.lit(True).alias("_heavy"))
    )
    chosen = keyed.join(F.broadcast(heavy), "_h", "left").where(F.col("_heavy").isNotNull() | (F.col("_h") < cut))
    chosen = chosen.withColumn("_w", F.when(F.col("_heavy").isNotNull(), F.lit(1.0)).otherwise(F.lit(HASH_RANGE / cut)))
    rows = chosen.groupBy("_w").agg(F.count(F.lit(1)).alias("_rows"))
    kept = repeats.dedup_events(chosen.drop("_h", "_heavy"), order=["_w"]).groupBy("_w").agg(
        F.count(F.lit(1)).alias("_kept")
    )
    est = rows.join(kept, "_w", "left").agg(
        F.sum(F.col("_w") * (F.col("_rows") - F.coalesce(F.col("_kept"), F.lit(0)))).alias("_removed"),
        F.sum(F.col("_w") * F.col("_rows")).alias("_rows"),
    )
    return est.select(
        F.when(F.col("_rows") > 0, F.col("_removed") * 100.0 / F.col("_rows"))
        .otherwise(F.lit(0.0))
        .alias("removed_share")
    )


def match_rate(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row, ``match_rate``: percent of events whose product's chosen item has a category."""
    per_product = events.groupBy(ITEM_KEY).agg(F.count(F.lit(1)).alias("_events"))
    reduced = items.one_row_per_key(catalogue).where(F.col(ITEM_KEY).isNotNull())
    joined = per_product.join(reduced, ITEM_KEY, "left")
    agg = joined.agg(
        F.coalesce(F.sum("_events"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("category_id").isNotNull(), F.col("_events"))), F.lit(0)).alias("_hit"),
    )
    return agg.select(audits.percentage(F.col("_hit"), F.col("_rows")).alias("match_rate"))


def approx_removed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of the four months' events that repeat removal would drop."""
    return removed_share(tables.month_events(spark, folder))


def approx_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated match rate of enriching the four months, from per-product counts."""
    return match_rate(tables.month_events(spark, folder), tables.items(spark, folder))
