"""Repeat removal and predecessor lookup on small hand-built events.

Every case is one key; times are seconds after 2022-10-31 23:59:59 UTC, so most cross a month
end. Small bucket sizes push rows across bucket edges to exercise the skew-proof plan.
"""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import repeats
from cartwheel.schema import EVENT_SCHEMA

BASE = datetime(2022, 10, 31, 23, 59, 59, tzinfo=timezone.utc)
SESSION = "00000000-0000-4000-8000-00000000000a"


def at(seconds):
    return None if seconds is None else BASE + timedelta(seconds=seconds)


def events(spark, times, **overrides):
    row = {"event_type": "view", "product_id": 101, "price": Decimal("2.50"), "user_id": 3000000001, "user_session": SESSION}
    row.update(overrides)
    return spark.createDataFrame(
        [(at(t), row["event_type"], row["product_id"], row["price"], row["user_id"], row["user_session"]) for t in times],
        EVENT_SCHEMA,
    )


def naive(seconds):
    """``at(seconds)`` as Spark returns it in a UTC session: without a zone."""
    return None if seconds is None else at(seconds).replace(tzinfo=None)


def kept_times(df):
    out = []
    for r in df.collect():
        t = r["event_time"]
        out.append(None if t is None else round((t.replace(tzinfo=timezone.utc) - BASE).total_seconds(), 6))
    return sorted(out, key=lambda x: (x is None, x if x is not None else 0))


CASES = [
    ("single row", [0], [0]),
    ("exact copies", [0, 0, 0], [0]),
    ("on the boundary", [0, 1], [0]),
    ("just past it", [0, 1.000001], [0, 1.000001]),
    ("truncation trap", [0, 1.9], [0, 1.9]),
    ("bucket trap", [0.9, 1.1], [0.9]),
    ("chain", [0, 1, 2, 3, 5], [0, 5]),
    ("chain under a second", [0, 0.8, 1.6, 2.4], [0]),
    ("chain then a gap", [0, 0.8, 1.6, 3], [0, 3]),
    ("unordered input", [5, 1, 0], [0, 5]),
    ("over a minute", [0, 61], [0, 61]),
    ("one NULL time", [0, None], [0]),
    ("two NULL times", [0, None, None], [0, None]),
    ("only NULL times", [None, None], [None, None]),
]


@pytest.mark.parametrize("bucket", [60, 2])
@pytest.mark.parametrize("name,times,kept", CASES, ids=[c[0] for c in CASES])
def test_dedup_cases(spark, name, times, kept, bucket):
    assert kept_times(repeats.dedup_events(events(spark, times), bucket_seconds=bucket)) == kept


@pytest.mark.parametrize("name,times,kept", CASES, ids=[c[0] for c in CASES])
def test_null_session_changes_nothing(spark, name, times, kept):
    assert kept_times(repeats.dedup_events(events(spark, times, user_session=None))) == kept


def test_rows_differing_in_one_key_column_are_both_kept(spark):
    a = events(spark, [0])
    for column, value in [("event_type", "cart"), ("product_id", 102), ("price", Decimal("2.51")), ("user_id", 7), ("user_session", None)]:
        b = events(spark, [0.5], **{column: value})
        assert repeats.dedup_events(a.unionByName(b)).count() == 2, column


def test_empty_input_gives_empty_output(spark):
    assert repeats.dedup_events(events(spark, [])).count() == 0


def test_previous_event_time_with_ties_and_nulls(spark):
    df = events(spark, [0, 0, 3, None, None])
    rows = Counter(
        (r["event_time"], r["prev_event_time"]) for r in repeats.previous_event_time(df, bucket_seconds=2).collect()
    )
    assert rows == Counter([
        (naive(0), None),
        (naive(0), naive(0)),
        (naive(3), naive(0)),
        (None, naive(3)),
        (None, None),
    ])


def test_previous_event_time_reaches_across_empty_buckets(spark):
    df = events(spark, [0, 500, 500.5])
    got = {r["event_time"]: r["prev_event_time"] for r in repeats.previous_event_time(df, bucket_seconds=2).collect()}
    assert got == {naive(0): None, naive(500): naive(0), naive(500.5): naive(500)}


def test_gap_seconds_is_exact_and_keeps_minutes(spark):
    df = events(spark, [0, 61.000001])
    gaps = sorted(r["gap_seconds"] for r in repeats.with_gap_seconds(df).collect() if r["gap_seconds"] is not None)
    assert gaps == [Decimal("61.000001")]


def test_near_pairs_are_exactly_the_dropped_timed_rows(spark):
    times = [0, 0, 0.5, 1.5, 2.5000001, 4, 4, 9, None, None]
    df = events(spark, times)
    kept = repeats.dedup_events(df, bucket_seconds=2).count()
    pairs = repeats.near_duplicate_pairs(df, bucket_seconds=2)
    dropped_null = 1
    assert kept + pairs.count() + dropped_null == len(times)
    assert repeats.count_near_pairs(df, bucket_seconds=2).first()["near_pairs"] == pairs.count()


def test_hot_key_and_copy_group_spread_over_buckets(spark):
    # One key with a long chain every 0.4 s plus a large group of exact copies: only the
    # first row of the chain and the copies' first row survive.
    chain = [i * 0.4 for i in range(2000)]
    copies = [5000.0] * 3000
    df = events(spark, chain + copies).repartition(16)
    kept = kept_times(repeats.dedup_events(df, bucket_seconds=3))
    assert kept == [0, 5000.0]
    assert repeats.near_duplicate_pairs(df, bucket_seconds=3).count() == len(chain) - 1 + len(copies) - 1


def test_dedup_is_idempotent_and_order_free(spark):
    times = [0, 0.3, 0.3, 1.2, 2.4, 2.41, 7, 8.5, 8.5, 20]
    df = events(spark, times)
    once = repeats.dedup_events(df)
    twice = repeats.dedup_events(once)
    shuffled = repeats.dedup_events(df.orderBy(F.rand(3)).repartition(5))
    assert kept_times(once) == kept_times(twice) == kept_times(shuffled)


def test_tie_breaker_columns_choose_the_kept_row(spark):
    df = events(spark, [0, 0]).withColumn("source_rank", F.monotonically_increasing_id() % 2)
    df = df.withColumn("source", F.concat(F.lit("m"), F.col("source_rank").cast("string")))
    kept = repeats.dedup_events(df, order=["source_rank", "source"]).collect()
    assert [r["source_rank"] for r in kept] == [0]


def test_near_pairs_across_sources(spark):
    a = events(spark, [0]).withColumn("source", F.lit("oct")).withColumn("rank", F.lit(0))
    b = events(spark, [0.5, 0.5]).withColumn("source", F.lit("nov")).withColumn("rank", F.lit(1))
    rows = repeats.near_pairs_across(a.unionByName(b), "source", "rank").collect()
    assert [(r["source"], r["prev_source"]) for r in rows] == [("nov", "oct")]


def test_zoneless_times_are_supported(spark):
    df = events(spark, [0, 0.5, 2]).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    assert repeats.dedup_events(df).count() == 2


def test_exact_duplicate_groups_group_nulls(spark):
    df = events(spark, [None, None, 1, 1, 1, 2])
    got = sorted((r["event_time"] is None, r["count"]) for r in repeats.exact_duplicate_groups(df).collect())
    assert got == [(False, 3), (True, 2)]


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_exact_lookup_deals_the_rows_by_bucket_once(spark):
    plan = final_plan(repeats.previous_event_time(events(spark, [0, 0.5, 70, None])))
    dealt = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(_key#\d+, _bucket#", line)]
    assert len([line for line in dealt if "ReusedExchange" not in line]) == 1


def test_only_keys_with_null_times_are_dealt_by_key(spark):
    df = events(spark, [0, 5, None, None]).union(events(spark, [0, 5], product_id=102)).union(events(spark, [None], product_id=103))
    deduped = repeats.dedup_events(df)
    assert Counter((r.product_id, r.event_time is None) for r in deduped.collect()) == {(101, False): 2, (101, True): 1, (102, False): 2, (103, True): 1}
    assert re.search(r"Join \[_mark#\d+L?\], \[_mark#\d+L?\], LeftSemi", final_plan(deduped))


def test_sessions_of_any_text_come_back_unchanged(spark):
    # made-up session ids: canonical, nearly canonical, and as long as a packed one
    texts = [SESSION, SESSION.upper(), SESSION + "\n", SESSION[:-1] + "\n", SESSION.replace("-", ""), "", "x" * 15, "x" * 16, "\x01" * 15, "\x00" * 14, "é" * 18, None]
    df = events(spark, [])
    for text in texts:
        df = df.unionByName(events(spark, [0, 0], user_session=text))
    assert Counter(r.user_session for r in repeats.dedup_events(df).collect()) == Counter(texts)
    assert Counter(r.user_session for r in repeats.previous_event_time(df).collect()) == Counter(texts * 2)
    assert Counter((r.user_session, r["count"]) for r in repeats.exact_duplicate_groups(df).collect()) == Counter((t, 2) for t in texts)


def test_sessions_are_shuffled_as_bytes(spark):
    plan = repeats.dedup_events(events(spark, [0, 5]))._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(" in plan
