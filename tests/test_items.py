"""Item choice, enrichment and match rate on the hand-written cases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators import audits, items
from cartwheel.schema import EVENT_SCHEMA, ITEM_SCHEMA

T = datetime(2022, 10, 1)


def test_item_choice_and_enrichment(spark):
    catalogue = spark.createDataFrame(
        [
            (1, 10, "a", "x"),
            (2, None, None, None),
            (2, 20, "b", "y"),
            (3, 30, None, "z"),
            (3, 31, "c", None),
            (4, None, None, "w"),
            (None, 60, "d", "v"),
        ],
        ITEM_SCHEMA,
    )
    events = spark.createDataFrame(
        [(T, "view", p, Decimal("1.00"), 1, None) for p in [1, 2, 3, 4, 5, None]], EVENT_SCHEMA
    )
    enriched = items.enrich(events, catalogue)
    got = {r["product_id"]: (r["category_id"], r["category_code"], r["brand"]) for r in enriched.collect()}
    assert got == {
        1: (10, "a", "x"),
        2: (20, "b", "y"),
        3: (30, None, "z"),
        4: (None, None, "w"),
        5: (None, None, None),
        None: (None, None, None),
    }
    assert enriched.count() == 6
    rate = audits.match_rate(enriched).first()
    assert (rate["rows"], rate["with_category"], rate["match_rate"]) == (6, 3, 50.0)
    assert audits.match_rate(enriched.limit(0)).first()["match_rate"] == 0.0


def test_one_row_per_key_returns_input_rows_and_ignores_order(spark):
    rows = [(7, 5, "b", "q"), (7, 5, "a", "r"), (7, None, "a", "a"), (7, 5, "a", "r"), (None, 1, None, None), (None, None, None, None)]
    catalogue = spark.createDataFrame(rows, ITEM_SCHEMA)
    reduced = {(r["product_id"], r["category_id"], r["category_code"], r["brand"]) for r in items.one_row_per_key(catalogue).collect()}
    assert reduced == {(7, 5, "a", "r"), (None, 1, None, None)}
    assert reduced <= set(rows)
    shuffled = items.one_row_per_key(catalogue.orderBy(F.rand(1)).repartition(3)).collect()
    assert {tuple(r) for r in shuffled} == reduced


def test_strings_compare_by_code_point(spark):
    catalogue = spark.createDataFrame([(1, 1, "b", "x"), (1, 1, "B", "x"), (1, 1, " b", "x")], ITEM_SCHEMA)
    assert items.one_row_per_key(catalogue).first()["category_code"] == " b"


def test_item_conflicts_and_unmatched(spark):
    catalogue = spark.createDataFrame(
        [(1, 1, "a", "x"), (1, 1, "a", "x"), (2, 1, "a", "x"), (2, 1, "a", None), (2, 1, "a", None), (None, 5, "z", "z")],
        ITEM_SCHEMA,
    )
    conflicts = {(r["product_id"], r["item_rows"], r["variants"]) for r in items.item_conflicts(catalogue).collect()}
    assert conflicts == {(2, 3, 2)}
    events = spark.createDataFrame(
        [(T, "view", p, Decimal("1.00"), 1, None) for p in [1, 3, 3, None]], EVENT_SCHEMA
    )
    assert {tuple(r) for r in items.unmatched_products(events, catalogue).collect()} == {(3, 2)}


def test_enrichment_report_flags_missing_columns(spark):
    events = spark.createDataFrame([(T, "view", 1, Decimal("1.00"), 1, None)], EVENT_SCHEMA)
    report = audits.enrichment_report(events, events.withColumn("category_id", F.lit(None).cast("long"))).first()
    assert report["missing_columns"] == ["category_code", "brand"]
    assert report["passed"] is False


def test_join_strategy_follows_measured_size(spark):
    from tests.conftest import data_dir
    from cartwheel.sources import tables

    folder = data_dir("sf0.01")
    events, reduced = tables.month_events(spark, folder), items.one_row_per_key(tables.items(spark, folder))
    small = items.left_join_items(events, reduced)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    large = items.left_join_items(events, reduced, broadcast_bytes=0)
    assert sorted(map(repr, small.collect())) == sorted(map(repr, large.collect()))
    assert items.payload_bytes(reduced) > 0


item_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3]),
        st.sampled_from([None, 10, 20]),
        st.sampled_from([None, "a", "B", " a"]),
        st.sampled_from([None, "x", "y"]),
    ),
    max_size=25,
)


def brute_force_choice(rows):
    def rank(r):
        return (
            sum(v is None for v in r[1:]),
            *[part for v in r[1:] for part in (v is None, v if v is not None else 0 if not isinstance(v, str) else "")],
        )

    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    return {min(group, key=lambda r: (rank(r), repr(r))) for group in by_key.values()}


@settings(max_examples=25, deadline=None)
@given(rows=item_rows)
def test_one_row_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ITEM_SCHEMA).repartition(3)
    got = {tuple(r) for r in items.one_row_per_key(df).collect()}
    assert got == brute_force_choice(rows)
