"""Sessions that no person could keep up: too many events within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.repeats import epoch_micros, floor_div

PERIOD_SECONDS, MOST_EVENTS = 3600, 1800


def busy_sessions(
    events: DataFrame, session: str = "user_session", time: str = "event_time",
    seconds: int = PERIOD_SECONDS, most: int = MOST_EVENTS,
) -> DataFrame:
    """Sessions with more than ``most`` events in some period of ``seconds``, its end left out.

    Events are first counted by fixed block of ``seconds``. A block with more than ``most`` events
    settles its session. Elsewhere a period that is too busy must lie across two neighbouring blocks
    with more than ``most`` events together; only there are rows put in order, at most twice ``most``
    at a time, to see whether the ``most``-th event after some event comes before the period ends. So
    neither a session of months nor a burst of events ends up in one task.
    """
    micros = seconds * 1_000_000
    timed = events.where(F.col(session).isNotNull() & F.col(time).isNotNull()).select(
        F.col(session).alias("session"), epoch_micros(events, time).alias("at")
    )
    timed = timed.withColumn("block", floor_div(F.col("at"), micros))
    blocks = timed.groupBy("session", "block").agg(F.count(F.lit(1)).alias("n"))
    settled = blocks.where(F.col("n") > most).select("session").distinct()
    # Each block counts for the pair that it opens and for the pair that it closes.
    pair = F.explode(F.array(F.col("block") - 1, F.col("block"))).alias("pair")
    mild = blocks.where(F.col("n") <= most)
    pairs = mild.select("session", pair, "n").groupBy("session", "pair").agg(F.sum("n").alias("n")).where(F.col("n") > most)
    near = timed.select("session", "at", "block", pair).join(pairs.select("session", "pair"), ["session", "pair"]).join(
        mild.select("session", "block"), ["session", "block"]
    )
    after = F.lead("at", most).over(Window.partitionBy("session", "pair").orderBy("at"))
    across = near.withColumn("after", after).where(F.col("after") - F.col("at") < micros).select("session")
    return settled.unionByName(across).distinct().select(F.col("session").alias(session))


def crawler_report(events: DataFrame, kept: DataFrame) -> DataFrame:
    """Busy sessions with their share of all events, and of the rows missing in ``kept``.

    ``kept`` is ``events`` without repeats. Rows without a session or time count in the totals.
    """
    sizes = events.groupBy("user_session").agg(F.count(F.lit(1)).alias("events"))
    left = kept.groupBy("user_session").agg(F.count(F.lit(1)).alias("left"))
    totals = sizes.agg(F.sum("events").alias("all_events")).crossJoin(left.agg(F.coalesce(F.sum("left"), F.lit(0)).alias("all_left")))
    found = busy_sessions(events).join(sizes, "user_session").join(left, "user_session", "left").crossJoin(totals)
    removed = F.col("events") - F.coalesce("left", F.lit(0))
    all_removed = F.col("all_events") - F.col("all_left")
    return found.select(
        "user_session",
        "events",
        (100.0 * F.col("events") / F.col("all_events")).alias("share"),
        removed.alias("events_removed"),
        F.when(all_removed > 0, 100.0 * removed / all_removed).otherwise(0.0).alias("removed_share"),
    )
