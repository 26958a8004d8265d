"""Random events against a plain-Python statement of the repeat rule."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.operators import repeats
from cartwheel.schema import EVENT_SCHEMA

BASE = datetime(2022, 11, 30, 23, 59, 58, tzinfo=timezone.utc)

# Times in tenths of a second around bucket edges and the one-second boundary, or NULL.
times = st.one_of(st.none(), st.integers(min_value=0, max_value=80).map(lambda t: t / 10))
keys = st.tuples(st.sampled_from(["view", "cart", None]), st.sampled_from([1, 2]), st.sampled_from([None, "s"]))
rows_strategy = st.lists(st.tuples(keys, times), min_size=0, max_size=40)


def brute_force(rows):
    """(time, key, prev) per row, by sorting each key's rows: time ascending, NULL last."""
    by_key = {}
    for key, t in rows:
        by_key.setdefault(key, []).append(t)
    out = []
    for key, ts in by_key.items():
        ordered = sorted(ts, key=lambda t: (t is None, t if t is not None else 0))
        prev = None
        for t in ordered:
            out.append((t, key, prev))
            prev = t
    return out


def kept(rows):
    out = Counter()
    for t, key, prev in brute_force(rows):
        if prev is None or (t is not None and round(t - prev, 6) > 1):
            out[(t, key)] += 1
    return out


def near(rows):
    out = Counter()
    for t, key, prev in brute_force(rows):
        if t is not None and prev is not None and round(t - prev, 6) <= 1:
            out[(t, prev, key)] += 1
    return out


def to_df(spark, rows):
    data = [
        (None if t is None else BASE + timedelta(seconds=t), k[0], k[1], Decimal("1.00"), 7, k[2])
        for k, t in rows
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA).repartition(3)


def seconds(ts):
    return None if ts is None else round((ts.replace(tzinfo=timezone.utc) - BASE).total_seconds(), 6)


@settings(max_examples=25, deadline=None)
@given(rows=rows_strategy, bucket=st.sampled_from([2, 3, 60]))
def test_dedup_matches_brute_force(spark, rows, bucket):
    got = Counter(
        (seconds(r["event_time"]), (r["event_type"], r["product_id"], r["user_session"]))
        for r in repeats.dedup_events(to_df(spark, rows), bucket_seconds=bucket).collect()
    )
    assert got == kept(rows)


@settings(max_examples=20, deadline=None)
@given(rows=rows_strategy, bucket=st.sampled_from([2, 3, 60]))
def test_predecessors_and_pairs_match_brute_force(spark, rows, bucket):
    df = to_df(spark, rows)
    got = Counter(
        (seconds(r["event_time"]), (r["event_type"], r["product_id"], r["user_session"]), seconds(r["prev_event_time"]))
        for r in repeats.previous_event_time(df, bucket_seconds=bucket).collect()
    )
    assert got == Counter(brute_force(rows))
    pairs = Counter(
        (seconds(r["event_time"]), seconds(r["prev_event_time"]), (r["event_type"], r["product_id"], r["user_session"]))
        for r in repeats.near_duplicate_pairs(df, bucket_seconds=bucket).collect()
    )
    assert pairs == near(rows)
