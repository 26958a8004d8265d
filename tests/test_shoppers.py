"""Baskets, crawlers, segments and sales figures against plain versions on small and odd tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from itertools import combinations
from statistics import fmean, pstdev

import pytest

from cartwheel.operators import baskets, crawlers, repeats, segments
from cartwheel.plans import scenarios, shoppers
from cartwheel.schema import EVENT_SCHEMA
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (shoppers.bought_together, shoppers.BOUGHT_TOGETHER_SQL),
    (shoppers.crawler_sessions, shoppers.CRAWLER_SESSIONS_SQL),
    (shoppers.abandoned_carts, shoppers.ABANDONED_CARTS_SQL),
    (shoppers.returning_buyers, shoppers.RETURNING_BUYERS_SQL),
    (shoppers.price_drift, shoppers.PRICE_DRIFT_SQL),
]
START = datetime(2022, 10, 31, 23, 30, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_query_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def test_a_heavy_buyer_is_split_into_blocks(spark):
    draw = random.Random(1)
    products = {user: draw.sample(range(400), 300 if user == 0 else draw.randrange(1, 6)) for user in range(80)}
    bought = spark.createDataFrame([(u, p) for u, found in products.items() for p in found], "user_id long, product_id int")
    want = Counter(pair for found in products.values() for pair in combinations(sorted(found), 2))
    for block in (7, 100, 1000):
        got = {tuple(row)[:2]: row["buyers_both"] for row in baskets.product_pairs(bought, block).collect()}
        assert got == want


def test_busy_sessions_at_the_borders(spark):
    """More than 5 events within 10 seconds, the end left out, at any place in the fixed blocks."""
    draw = random.Random(2)
    times = {"exact": [0, 1, 2, 3, 4], "just": [0, 1, 2, 3, 4, 9.999999], "end": [0, 1, 2, 3, 4, 10], "same": [3] * 6, "few": [3] * 5}
    times |= {f"{name}+{shift}": [t + shift for t in found] for name, found in list(times.items()) for shift in (-7, 5.5, 9.999999, 10, 1793)}
    times |= {str(i): [draw.randrange(-120, 120) / draw.choice([2, 4]) for _ in range(draw.randrange(1, 25))] for i in range(300)}
    rows = [(session, START + timedelta(seconds=t)) for session, found in times.items() for t in found]
    rows += [(None, START)] * 9 + [("timeless", None)] * 9
    got = crawlers.busy_sessions(spark.createDataFrame(rows, "user_session string, event_time timestamp"), seconds=10, most=5)
    want = {s for s, found in times.items() if any(sum(t <= u < t + 10 for u in found) > 5 for t in found)}
    assert 50 < len(want) < 300
    assert sorted(row[0] for row in got.collect()) == sorted(want)


def test_crawler_shares(spark):
    event = lambda seconds, session, product: (START + timedelta(seconds=seconds), "view", product, Decimal(1), 1, session)
    # One session makes 1,801 events in just under an hour over a month's end, another 1,800.
    rows = [event(i * 1.999, "fast", i % 2) for i in range(1801)] + [event(i * 1.999, "person", i % 2) for i in range(1800)]
    rows += [event(0, "fast", 0)] * 10 + [event(0, None, 0)] * 2
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    kept = events.distinct()
    assert [tuple(row) for row in crawlers.crawler_report(events, kept).collect()] == [
        ("fast", 1811, 100.0 * 1811 / len(rows), 10, 100.0 * 10 / 11)
    ]
    assert crawlers.crawler_report(events.limit(0), kept.limit(0)).collect() == []


def test_repeats_but_for_the_price(spark):
    event = lambda seconds, price, kind="view": (None if seconds is None else START + timedelta(seconds=seconds), kind, price)
    rows = [event(0, 1), event(0, 2), event(0, 2), event(1, 1), event(2.000001, 2), event(3, None), event(3.5, None), event(4.5, 1)]
    rows += [event(59.5, 1, "cart"), event(60.5, 2, "cart"), event(None, 3, "cart"), event(None, 4, "cart")]
    found = repeats.repeats_but_for(spark.createDataFrame(rows, "event_time timestamp, event_type string, price int"), "price", ["event_type"])
    seconds = sorted((r["event_type"], round((r["event_time"].replace(tzinfo=timezone.utc) - START).total_seconds(), 6)) for r in found.collect())
    assert seconds == [("cart", 60.5), ("view", 0), ("view", 1), ("view", 3), ("view", 4.5)]


def check_segments(rows):
    """Nearly all buyers are nearest to the mean of their own segment."""
    raw = [[r["purchases"], float(r["spent"]), r["last_purchase"] and r["last_purchase"].timestamp()] for r in rows]
    scaled = []
    for values in zip(*raw):
        known = [v for v in values if v is not None]
        mean, sd = (fmean(known), pstdev(known)) if known else (0, 0)
        scaled.append([0.0 if v is None or not sd else (v - mean) / sd for v in values])
    members = defaultdict(list)
    for row, point in zip(rows, zip(*scaled)):
        members[row["segment"]].append(point)
    centres = {s: [fmean(c) for c in zip(*points)] for s, points in members.items()}
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    stray = sum(min(away(p, c) for c in centres.values()) < away(p, centres[s]) - 1e-9 for s, found in members.items() for p in found)
    assert stray <= 0.01 * len(rows)
    spent = defaultdict(list)
    for row in rows:
        spent[row["segment"]].append(row["spent"])
    means = [sum(spent[s]) / len(spent[s]) for s in sorted(spent)]
    assert means == sorted(means, reverse=True)
    return sorted(members)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_of_stored_buyers(spark, scale):
    assert check_segments(shoppers.customer_segments(spark, data_dir(scale)).collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize("kinds,groups", [(0, 0), (1, 1), (3, 3), (4, 4), (5, 4)])
def test_few_different_buyers(spark, kinds, groups):
    rows = [(i, i % kinds, Decimal(i % kinds * 5), None if i % kinds == 1 else START) for i in range(40)] if kinds else []
    users = spark.createDataFrame(rows, "user_id long, purchases long, spent decimal(20,2), last_purchase timestamp")
    found = segments.segment_buyers(users).collect()
    assert len({row["segment"] for row in found}) == groups
    if kinds in (1, 3, 4):
        assert len({(row["purchases"], row["segment"]) for row in found}) == kinds


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_figures(spark, scale):
    customers = scenarios.customers_from_months(spark, data_dir(scale))
    con = duck(data_dir(scale))
    stored = customers.toArrow()
    con.register("customers", stored)
    got = rows_of_spark(shoppers.sales_figures(customers))
    assert got == rows_of_duck(con, shoppers.CUSTOMERS_SALES_SQL)
    assert len(got) > 20


def test_sales_report_publishes_its_rows(spark):
    report = shoppers.sales_report(spark, data_dir("sf0.001"))
    assert report.columns == ["period", "start", "category_code", "purchases", "buyers", "revenue"]
    by_period = {row["period"]: row[1:] for row in report.groupBy("period").sum("purchases", "revenue").collect()}
    assert by_period["day"] == by_period["month"]
