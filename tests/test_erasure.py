"""Erasing shoppers from small made-up tables."""

import pytest

from cartwheel.plans import erasure
from cartwheel.sources import catalog, versions, workspace

SCHEMA = "user_id long, user_session string, price int"


def test_guests_of_an_erased_session_go_and_all_others_stay(spark):
    db = workspace.fresh_database(spark)
    first = [(1, "a", 1), (1, None, 2), (2, "b", 3), (2, "b", 3), (None, None, 4), (None, "b", 5)]
    second = [(None, "a", 6), (None, "A", 7), (3, "a", 8), (None, None, 4)]
    versions.publish(spark, spark.createDataFrame(first, SCHEMA), f"{db}.one")
    catalog.write_table(spark.createDataFrame(second, SCHEMA), f"{db}.two")
    versions.publish(spark, spark.createDataFrame([], SCHEMA), f"{db}.none")
    asked = spark.createDataFrame([(1,), (1,), (None,), (99,)], "user_id long")
    report = {r.table_name: r for r in erasure.erase_shoppers(spark, asked, db, ["one", "two"], ["none"]).collect()}
    assert {t: (r.rows_before, r.rows_after) for t, r in report.items()} == {"one": (6, 4), "two": (4, 3), "none": (0, 0)}
    assert sorted(r.price for r in spark.table(f"{db}.one").collect()) == [3, 3, 4, 5]
    assert sorted(r.price for r in spark.table(f"{db}.two").collect()) == [4, 7, 8]
    # A plain table isn't a version that this process wrote, so it is named instead of dropped.
    assert [len(report[t].left_behind) for t in ("one", "two", "none")] == [0, 1, 0]
    assert spark.table(report["two"].left_behind[0]).count() == 4
    again = erasure.erase_shoppers(spark, asked, db, ["one", "two"], ["none"]).collect()
    assert all(r.rows_before == r.rows_after for r in again)


def test_missing_tables_stop_the_job(spark):
    with pytest.raises(ValueError, match="not found"):
        erasure.erase_shoppers(spark, spark.range(1).toDF("user_id"), workspace.fresh_database(spark), ["one"], [])
