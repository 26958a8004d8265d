"""Products that the same shoppers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About how many of a user's products one task pairs with as many others.
BLOCK_PRODUCTS = 1000


def bought_products(events: DataFrame) -> DataFrame:
    """Each user with each product that they bought, once; rows without a user or product are left out."""
    bought = events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return bought.select("user_id", "product_id").distinct()


def product_pairs(bought: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_id < other_product_id`` with ``buyers_both``, for pairs that some user bought both of.

    A user with k products makes k * (k - 1) / 2 pairs, and a reseller or a crawler may have bought
    most of the catalogue. So the products of a user are dealt into blocks by a hash. Every two
    blocks, and every block with itself, form one row, whose pairs are made and counted where that
    row lies; rows of one user spread over all tasks. Nearly all users have one block.
    """
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_products)).cast("int")
    sizes = bought.groupBy("user_id").agg(blocks.alias("blocks"))
    dealt = bought.join(sizes, "user_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    # A block goes to each combination (low, high) that it is part of.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = dealt.select("user_id", "product_id", "own", other.alias("other")).select(
        "user_id",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        F.when(F.col("own") <= F.col("other"), F.col("product_id")).alias("left"),
        F.when(F.col("own") >= F.col("other"), F.col("product_id")).alias("right"),
    )
    lists = placed.groupBy("user_id", "low", "high").agg(F.collect_list("left").alias("left"), F.collect_list("right").alias("right"))
    pairs = lists.select("low", "high", "right", F.explode("left").alias("a")).select("low", "high", "a", F.explode("right").alias("b"))
    once = pairs.where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    return once.groupBy(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("other_product_id")).agg(
        F.count(F.lit(1)).alias("buyers_both")
    )


def bought_together(events: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products with their common buyers, the buyers of each, and the lift.

    The lift says how many times more users bought both than would if the two had nothing to do
    with each other: ``buyers_both * users / (buyers * other_buyers)``.
    """
    bought = bought_products(events)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    users = bought.agg(F.count_distinct("user_id").alias("users"))
    counted = product_pairs(bought, block_products).join(buyers, "product_id").join(others, "other_product_id").crossJoin(users)
    lift = F.col("buyers_both") * F.col("users").cast("double") / (F.col("buyers") * F.col("other_buyers").cast("double"))
    return counted.select("product_id", "other_product_id", "buyers_both", "buyers", "other_buyers", lift.alias("lift"))
