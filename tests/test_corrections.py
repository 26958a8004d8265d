"""A corrected month: the table equals a full recomputation, and the changes add up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from cartwheel.operators import repeats
from cartwheel.plans import corrections, jobs
from cartwheel.schema import EVENT_SCHEMA
from cartwheel.sources import catalog, workspace

BORDER = datetime(2022, 11, 30, 23, 59, 50, tzinfo=timezone.utc)


def made_month(draw, size, start):
    """Few keys, many repeats, some without a time, price or session."""
    for _ in range(size):
        time = None if draw.random() < 0.1 else start + timedelta(milliseconds=500 * draw.randrange(40))
        yield time, draw.choice(["view", "purchase"]), draw.randrange(3), draw.choice([None, Decimal("1.50")]), 1, draw.choice([None, "s"])


def counted(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def months(spark):
    draw = random.Random(4)
    db = workspace.fresh_database(spark)
    tables = {"nov": list(made_month(draw, 60, BORDER)), "dec": list(made_month(draw, 60, BORDER + timedelta(seconds=10)))}
    for name, rows in tables.items():
        catalog.write_table(spark.createDataFrame(rows, EVENT_SCHEMA), f"{db}.{name}")
    jobs.union_months(spark, db, ["nov", "dec"])
    jobs.dedup_customers(spark, db)
    return db, tables


def test_a_correction_equals_a_full_recomputation(spark, months):
    db, tables = months
    before = counted(spark.table(f"{db}.customers"))
    corrected = spark.createDataFrame(tables["nov"][20:] + list(made_month(random.Random(5), 15, BORDER)), EVENT_SCHEMA)
    changes = corrections.correct_month(spark, db, "nov", corrected, ["nov", "dec"]).collect()
    after = counted(spark.table(f"{db}.customers"))
    assert after == counted(repeats.dedup_events(corrected.unionByName(spark.table(f"{db}.dec"))))
    difference = Counter({tuple(r)[1:7]: r["copies"] if r["change"] == "added" else -r["copies"] for r in changes})
    assert len(difference) == len(changes) > 0
    assert {row: after[row] - before[row] for row in after | before if after[row] != before[row]} == dict(difference)
    # Rows of December change too: their predecessors lie in November.
    assert any(r["event_time"] and r["event_time"].month == 12 for r in changes)
    again = corrections.correct_month(spark, db, "nov", corrected, ["nov", "dec"])
    assert again.collect() == []
    assert counted(spark.table(f"{db}.customers")) == after


def test_a_failed_check_publishes_nothing(spark, months, monkeypatch):
    db, tables = months
    before = counted(spark.table(f"{db}.customers"))
    monkeypatch.setattr(corrections, "_law", lambda expected: lambda stage: (_ for _ in ()).throw(catalog.CheckFailed("made up")))
    with pytest.raises(catalog.CheckFailed):
        corrections.correct_month(spark, db, "nov", spark.createDataFrame(tables["nov"][:5], EVENT_SCHEMA), ["nov", "dec"])
    assert counted(spark.table(f"{db}.customers")) == before
    assert spark.table(f"{db}.nov").count() == len(tables["nov"])
