"""Catalog jobs: staged swaps, recovery, folder loads, JDBC round trips and streams."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import items, repeats
from cartwheel.plans import cleaning, history, jobs, scenarios
from cartwheel.schema import EVENT_COLUMNS, EVENT_SCHEMA, MONTH_TABLES
from cartwheel.sources import catalog, tables, workspace
from cartwheel.sources.catalog import qualified
from tests.conftest import data_dir, rows_of_spark


def same_rows(a, b):
    return rows_of_spark(a) == rows_of_spark(b)


def test_publish_swaps_and_keeps_backup(spark):
    db = workspace.fresh_database(spark)
    t = qualified(db, "t")
    one = spark.range(3).toDF("x")
    catalog.publish(spark, one, t)
    catalog.publish(spark, spark.table(t).union(spark.table(t)), t, keep_backup=True)
    assert spark.table(t).count() == 6 and spark.table(t + "_old").count() == 3
    assert not catalog.exists(spark, t + "_stage")


def test_failed_check_publishes_nothing(spark):
    db = workspace.fresh_database(spark)
    t = qualified(db, "t")
    catalog.publish(spark, spark.range(3).toDF("x"), t)

    def reject(stage):
        raise catalog.CheckFailed("no")

    with pytest.raises(catalog.CheckFailed):
        catalog.publish(spark, spark.range(5).toDF("x"), t, check=reject)
    assert spark.table(t).count() == 3
    assert not catalog.exists(spark, t + "_stage") and not catalog.exists(spark, t + "_old")


def test_recover_restores_backup_after_a_stop_between_renames(spark):
    db = workspace.fresh_database(spark)
    t = qualified(db, "t")
    catalog.write_table(spark.range(4).toDF("x"), t + "_old")
    catalog.write_table(spark.range(1).toDF("x"), t + "_stage")
    assert catalog.recover(spark, t)
    assert spark.table(t).count() == 4 and not catalog.exists(spark, t + "_stage")
    assert not catalog.recover(spark, t)


def test_write_modes(spark):
    db = workspace.fresh_database(spark)
    t = qualified(db, "t")
    catalog.write_table(spark.range(2).toDF("x"), t, "replace")
    catalog.write_table(spark.range(3).toDF("x"), t, "append")
    catalog.write_table(spark.range(7).toDF("x"), t, "ignore")
    assert spark.table(t).count() == 5


def test_dedup_job_restart_changes_nothing(spark):
    folder = data_dir("sf0.001")
    db = workspace.fresh_database(spark)
    c = qualified(db, "customers")
    catalog.write_table(tables.month_events(spark, folder), c + "_old")
    jobs.dedup_customers(spark, db, resume=True)
    first = spark.table(c).count()
    report = jobs.dedup_customers(spark, db, resume=True).first()
    assert spark.table(c).count() == first == report["rows_after"]
    assert same_rows(spark.table(c), cleaning.dedup_events(spark, folder))


def test_enrichment_stops_when_items_are_missing(spark):
    folder = data_dir("sf0.001")
    db = workspace.fresh_database(spark)
    scenarios.register_tables(spark, db, folder, MONTH_TABLES)
    jobs.union_months(spark, db)
    with pytest.raises(jobs.MissingTable):
        jobs.enrich_events(spark, db)
    assert len(spark.table(qualified(db, "customers")).columns) == 6


def test_union_fails_before_touching_customers(spark):
    folder = data_dir("sf0.001")
    db = workspace.fresh_database(spark)
    scenarios.register_tables(spark, db, folder, MONTH_TABLES[:3])
    catalog.write_table(spark.range(1).toDF("x"), qualified(db, "customers"))
    with pytest.raises(jobs.MissingTable):
        jobs.union_months(spark, db)
    assert spark.table(qualified(db, "customers")).columns == ["x"]


def test_incremental_month_equals_full_dedup(spark):
    folder = data_dir("odd")
    assert same_rows(scenarios.append_month_incremental(spark, folder), cleaning.dedup_events(spark, folder))


def test_whole_job_from_months(spark):
    folder = data_dir("odd")
    expected = items.enrich(cleaning.dedup_events(spark, folder), tables.items(spark, folder))
    assert same_rows(scenarios.customers_from_months(spark, folder), expected)


def write_files(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="cartwheel-export-")
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    return root


HEADER = "event_time,event_type,product_id,price,user_id,user_session\n"
# Made-up export files for the test.
GOOD = HEADER + "2023-02-01 00:00:00 UTC,view,5.0,1.005,7,00000000-0000-4000-8000-00000000000A\n\n"
BAD = HEADER + "2023-02-01 00:00:00 UTC,view,5.5,1.00,7,\n"
REORDERED = "user_id,event_time,note,product_id,event_type,user_session,price\n" + '7,2023-02-01T00:00:01Z,"a\nb",5,view,NA,2\n'


def test_load_directory_picks_types_and_reports(spark):
    folder = write_files(
        {"a.csv": GOOD, "b.csv": BAD, "c.csv": REORDERED, "d.CSV": GOOD, "e.txt": "x", "sub/f.csv": GOOD, "h.csv": HEADER}
    )
    db = workspace.fresh_database(spark)
    with pytest.raises(jobs.LoadError) as err:
        jobs.load_directory(spark, folder, db)
    report = {r["table_name"]: (r["status"], r["csv_lines"], r["table_rows"]) for r in err.value.report.collect()}
    assert report == {"a": ("loaded", 2, 1), "b": ("failed", 1, None), "c": ("loaded", 2, 1), "h": ("loaded", 0, 0)}
    a = spark.table(qualified(db, "a")).first()
    assert (a["product_id"], a["price"], a["user_session"]) == (5, Decimal("1.01"), "00000000-0000-4000-8000-00000000000a")
    c = spark.table(qualified(db, "c"))
    assert c.columns == ["user_id", "event_time", "note", "product_id", "event_type", "user_session", "price"]
    assert c.first()["note"] == "a\nb" and c.first()["user_session"] is None
    assert not catalog.exists(spark, qualified(db, "b"))
    again = jobs.load_directory(spark, folder, db, fail_on_error=False)
    assert {r["table_name"]: r["status"] for r in again.collect()}["a"] == "skipped"


def test_tables_named_like_backups_and_stages_survive_other_loads(spark):
    db = workspace.fresh_database(spark)
    jobs.load_directory(spark, write_files({"sales_old.csv": GOOD, "sales_stage.csv": GOOD}), db)
    folder = write_files({"sales.csv": GOOD, "sales_old.csv": GOOD, "sales_stage.csv": GOOD, "sales__old.csv": GOOD})
    report = jobs.load_directory(spark, folder, db)
    assert {r["table_name"]: r["status"] for r in report.collect()} == {"sales": "loaded", "sales__old": "loaded", "sales_old": "skipped", "sales_stage": "skipped"}
    jobs.load_events(spark, folder, "sales.csv", db)
    assert [spark.table(qualified(db, t)).count() for t in ("sales", "sales_old", "sales_stage", "sales__old")] == [1, 1, 1, 1]


def test_windows_files_in_a_folder_with_odd_characters(spark):
    text = "\ufeff" + GOOD.replace("\n", "\r\n")
    folder = os.path.join(write_files({"my exports+1%20/a.csv": text}), "my exports+1%20")
    for number, path in enumerate((folder, "file:" + folder, "file://" + folder)):
        db = workspace.fresh_database(spark)
        assert jobs.load_directory(spark, path, db).first()["table_rows"] == 1, number
        assert spark.table(qualified(db, "a")).columns == HEADER.strip().split(",")


def test_reports_stay_readable_and_a_bad_item_file_fails_alone(spark):
    head = "product_id,category_id,category_code,brand\n"
    folder = write_files({"a.csv": GOOD, "item_1.csv": head + "5,1,x.y,b\n", "item_2.csv": head + "5.5,1,x.y,b\n"})
    reports = {k: r.collect() for k, r in jobs.run_from_csv(spark, folder, workspace.fresh_database(spark)).items()}
    assert {r["file_name"]: r["status"] for r in reports["items"]} == {"item_1.csv": "loaded", "item_2.csv": "failed"}
    assert (reports["enrich"][0]["with_category"], reports["enrich"][0]["item_rows"]) == (1, 1)
    db = workspace.fresh_database(spark)
    scenarios.register_tables(spark, db, data_dir("sf0.001"), [*MONTH_TABLES, "item_catalog"], {"item_catalog": "items"})
    reports = {k: r.collect() for k, r in jobs.run_from_months(spark, db).items()}
    assert reports["dedup"][0]["passed"] and len(reports["enrichment_audit"]) == 1


def test_plans_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for df in [cleaning.dedup_events(spark, folder), cleaning.near_duplicate_pairs(spark, folder)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = tables.month_events(spark, folder).where(F.col("user_id") == 1).select("user_id")
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,1)]" in text
    assert "ReadSchema: struct<user_id:bigint>" in text


def test_incremental_month_with_late_rows_and_null_times(spark):
    base = datetime(2022, 12, 31, 23, 0, 0, tzinfo=timezone.utc)

    def ev(key, seconds):
        t = None if seconds is None else base + timedelta(seconds=seconds)
        return (t, "view", key, Decimal("1.00"), 1, None)

    old = [ev(1, 3000), ev(1, 3000.5), ev(2, 50), ev(3, 10), ev(3, None), ev(4, 3599.9)]
    # A late row inside key 1's chain, a NULL-time row for a key whose timed rows are old, a
    # second NULL-time row, and a row just past midnight chained to key 4's last old row.
    new = [ev(1, 2999.8), ev(2, None), ev(3, None), ev(4, 3600.5), ev(5, 3700)]
    db = workspace.fresh_database(spark)
    catalog.write_table(spark.createDataFrame(old, EVENT_SCHEMA), qualified(db, "m1"))
    history.start_history(spark, db, ["m1"])
    report = history.add_month(spark, db, "m2", spark.createDataFrame(new, EVENT_SCHEMA), ["m1", "m2"]).where("month = '2022-12-01'").first()
    expected = repeats.dedup_events(spark.createDataFrame(old + new, EVENT_SCHEMA))
    assert same_rows(spark.table(qualified(db, "customers")).select(*EVENT_COLUMNS), expected)
    assert report["rows_before"] == 4


def test_stop_between_renames_is_repaired(spark, monkeypatch):
    db = workspace.fresh_database(spark)
    t = qualified(db, "t")
    catalog.publish(spark, spark.range(3).toDF("x"), t)
    real_rename = catalog.rename
    calls = []

    def stop_on_second(s, source, target):
        calls.append((source, target))
        if len(calls) == 2:
            raise RuntimeError("stopped between the renames")
        real_rename(s, source, target)

    monkeypatch.setattr(catalog, "rename", stop_on_second)
    with pytest.raises(RuntimeError):
        catalog.publish(spark, spark.range(7).toDF("x"), t)
    monkeypatch.setattr(catalog, "rename", real_rename)
    assert not catalog.exists(spark, t) and catalog.exists(spark, t + "_old")
    assert catalog.recover(spark, t)
    assert spark.table(t).count() == 3
    catalog.publish(spark, spark.range(7).toDF("x"), t)
    assert spark.table(t).count() == 7 and not catalog.exists(spark, t + "_stage")


def test_repeat_removal_reads_its_input_once(spark):
    folder = data_dir("sf0.001")
    for df in [cleaning.dedup_events(spark, folder), cleaning.previous_event_time(spark, folder)]:
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        final = plan.split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 4, final
        assert "ReusedExchange" in final


def test_new_items_replace_those_of_their_products(spark):
    db = workspace.fresh_database(spark)
    event = "timestamp'2023-01-01', 'view', {}, 1.00BD, 1L, 's'"
    spark.sql(" UNION ALL ".join("SELECT " + event.format(p) for p in ("1", "2", "2", "3", "NULL"))).toDF(*EVENT_SCHEMA.names).write.saveAsTable(f"{db}.customers")
    rows = [(1, 10, "old.one", "a"), (2, 20, "old.two", "b"), (2, 21, "old.two", "b"), (None, 5, "old.none", None)]
    catalog.write_table(spark.createDataFrame(rows, "product_id int, category_id long, category_code string, brand string"), f"{db}.items")
    head = "product_id,category_id,category_code,brand\n"
    # Made-up item files: the second has a bad value.
    folder = write_files({"item_1.csv": head + "2,22,new.two,\n2,22,new.two,\n,6,new.none,\n4,40,new.four,d\n", "item_2.csv": head + "1,1.5,x,y\n", "a.csv": GOOD})
    for _ in range(2):
        reports = jobs.refresh_items(spark, folder, db)
        assert {r["file_name"]: r["status"] for r in reports["load"].collect()} == {"item_1.csv": "loaded", "item_2.csv": "failed"}
        assert tuple(reports["items"].first()) == (5, 3)
        items_now = sorted(tuple(r) for r in spark.table(f"{db}.items").where("product_id IS NOT NULL").collect())
        assert items_now == [(1, 10, "old.one", "a"), (2, 22, "new.two", None), (2, 22, "new.two", None), (4, 40, "new.four", "d")]
        got = sorted((r["product_id"] or 0, r["category_code"], r["brand"]) for r in spark.table(f"{db}.customers").collect())
        assert got == [(0, None, None), (1, "old.one", "a"), (2, "new.two", None), (2, "new.two", None), (3, None, None)]
        assert spark.table(f"{db}.customers_old").count() == 5
    before = jobs.refresh_items(spark, write_files({"a.csv": GOOD}), db)
    assert before["load"].collect() == [] and spark.table(f"{db}.items").count() == 5
