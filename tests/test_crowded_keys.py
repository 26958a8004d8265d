"""Keys that have no repeats are told apart without shuffling their rows."""

from __future__ import annotations

from collections import Counter

from cartwheel.operators import audits, repeats
from tests.test_repeats import CASES, events, kept_times


def mixed(spark):
    """Each case as a key of its own, beside keys of single rows."""
    df = events(spark, [0], product_id=0)
    for product, (_, times, _) in enumerate(CASES, 1):
        df = df.unionByName(events(spark, times, product_id=product))
    return df.unionByName(events(spark, [None, None, 3], product_id=None))


def test_stored_events_lose_the_same_repeats(spark):
    df = mixed(spark)
    assert Counter(repeats.dedup_stored_events(df).collect()) == Counter(repeats.dedup_events(df).collect())
    assert kept_times(repeats.dedup_stored_events(events(spark, [59.9, 60.2, 61.3, None]))) == [59.9, 61.3]


def test_every_row_is_in_one_part_and_keys_stay_whole(spark):
    df = mixed(spark)
    crowded, lone = repeats.split_crowded(df)
    assert Counter(crowded.collect()) + Counter(lone.collect()) == Counter(df.collect())
    assert not {r.product_id for r in crowded.collect()} & {r.product_id for r in lone.collect()}
    assert repeats.count_near_pairs(crowded).first() == repeats.count_near_pairs(df).first()
    assert repeats.count_near_pairs(lone).first()["near_pairs"] == 0


def test_audit_of_single_rows_shuffles_only_hashes(spark):
    df = spark.range(5000).selectExpr(
        "timestamp_seconds(id) AS event_time", "'view' AS event_type", "int(id) AS product_id",
        "1.00BD AS price", "id AS user_id", "string(uuid()) AS user_session",
    ).localCheckpoint()
    crowded, lone = repeats.split_crowded(df)
    assert crowded.count() < 50 and lone.count() > 4950
    assert audits.dedup_verdict(df).first()["passed"]
