"""Item catalogue reduction and enrichment of events with item attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.schema import EVENT_COLUMNS, ITEM_ATTRIBUTES, ITEM_KEY


def _completeness_rank(attributes: Sequence[str]) -> Column:
    """Orders candidate rows: fewest NULL attributes, then each attribute ascending, NULLs last.

    Strings compare by UTF-8 bytes, which is code point order.
    """
    nulls = sum((F.col(a).isNull().cast("int") for a in attributes), F.lit(0))
    fields = [nulls.alias("_nulls")]
    for a in attributes:
        fields += [F.col(a).isNull().alias(f"_{a}_null"), F.col(a).alias(a)]
    return F.struct(*fields)


def one_row_per_key(
    items: DataFrame, key: str = ITEM_KEY, attributes: Sequence[str] = ITEM_ATTRIBUTES
) -> DataFrame:
    """One whole input row per key value (all NULL keys form one group): the most complete row.

    Runs as an aggregation (``min`` of an ordering struct), so Spark reduces each key on the map
    side before the shuffle and a product with many catalogue rows never lands whole in one task.
    """
    best = F.min(_completeness_rank(attributes)).alias("_best")
    return items.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{a}").alias(a) for a in attributes]
    )


DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes of a value of each fixed-width type (wider types count as 16).
_FIXED_WIDTH = {"byte": 1, "short": 2, "integer": 4, "long": 8, "float": 4, "double": 8, "date": 4, "timestamp": 8}


def payload_bytes(df: DataFrame) -> int:
    """Exact bytes of the values of ``df``'s rows: strings by their UTF-8 length, other
    columns by their fixed width, plus one byte per column for its NULL flag."""
    widths = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            widths.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 1)
        else:
            widths.append(F.lit(_FIXED_WIDTH.get(f.dataType.typeName(), 16) + 1))
    total = sum(widths[1:], widths[0]) if widths else F.lit(0)
    return int(df.agg(F.coalesce(F.sum(total), F.lit(0))).first()[0])


def left_join_items(
    events: DataFrame,
    reduced_items: DataFrame,
    key: str = ITEM_KEY,
    attributes: Sequence[str] = ITEM_ATTRIBUTES,
    event_columns: Sequence[str] = EVENT_COLUMNS,
    broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Every event once, with the attributes of the item whose key equals its key.

    Plain equality: a NULL key never matches. ``reduced_items`` must hold one row per key
    (``one_row_per_key``), which is what keeps the row count.

    The join strategy follows a measured size: the item side's exact payload is summed first,
    and when it is at most ``broadcast_bytes`` it is broadcast, so the events are never
    shuffled. Beyond that (or with ``broadcast_bytes=None``) Spark joins by sort-merge, and
    adaptive execution splits a hot product's partition.
    """
    e = events.select(*event_columns).alias("e")
    i = reduced_items.select(key, *attributes)
    if broadcast_bytes is not None and payload_bytes(i) <= broadcast_bytes:
        i = F.broadcast(i)
    i = i.alias("i")
    joined = e.join(i, F.col(f"e.{key}") == F.col(f"i.{key}"), "left")
    return joined.select(*[F.col(f"e.{c}") for c in event_columns], *[F.col(f"i.{a}") for a in attributes])


def enrich(events: DataFrame, items: DataFrame) -> DataFrame:
    """Reduces the raw catalogue to one row per product, then left-joins it onto the events."""
    return left_join_items(events, one_row_per_key(items))


def item_conflicts(
    items: DataFrame, key: str = ITEM_KEY, attributes: Sequence[str] = ITEM_ATTRIBUTES
) -> DataFrame:
    """Keys whose rows carry at least two distinct attribute triples (NULL equals NULL)."""
    per_variant = (
        items.where(F.col(key).isNotNull())
        .groupBy(key, *attributes)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_variant.groupBy(key)
        .agg(F.sum("_rows").cast("long").alias("item_rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def unmatched_products(events: DataFrame, items: DataFrame, key: str = ITEM_KEY) -> DataFrame:
    """Event keys with no catalogue row, and how many events carry each."""
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("events")
    )
    known = items.where(F.col(key).isNotNull()).select(key)
    return counts.join(known, key, "left_anti")


def with_category(rows: DataFrame, column: str = "category_id") -> DataFrame:
    """Rows whose ``column`` IS NOT NULL, repeats kept."""
    return rows.where(F.col(column).isNotNull())
