"""Publishing in one step, and months of which only the changed ones are written."""

from __future__ import annotations

import threading
from collections import Counter

import pytest

from cartwheel.operators import repeats
from cartwheel.plans import history
from cartwheel.schema import EVENT_COLUMNS, MONTH_TABLES
from cartwheel.sources import catalog, month_partitions, tables, versions, workspace
from tests.conftest import data_dir


def test_readers_always_find_one_whole_version(spark):
    name = workspace.fresh_database(spark) + ".numbers"
    versions.publish(spark, spark.range(100).toDF("a"), name)
    seen, ended = [], threading.Event()

    def read():
        while not ended.is_set():
            try:
                table = spark.table(name)
                seen.append((tuple(table.columns), table.count()))
            except Exception as error:
                seen.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(1, 9):
        # Each version is made from the one before, with one more column and more rows.
        versions.publish(spark, spark.table(name).union(spark.table(name)).selectExpr("*", f"{i} AS c{i}").drop(f"c{i - 1}"), name, backup=name + "_old")
    ended.set()
    reader.join()
    known = {(("a",), 100)} | {(("a", f"c{i}"), 100 * 2**i) for i in range(1, 9)}
    assert len(seen) > 8 and set(seen) <= known
    assert spark.table(name + "_old").count() == 12800


def test_a_failed_version_changes_nothing(spark):
    name = workspace.fresh_database(spark) + ".numbers"
    catalog.write_table(spark.range(3).toDF("a"), name)
    versions.publish(spark, spark.table(name).where("a > 0"), name, backup=name + "_old")
    assert (spark.table(name).count(), spark.table(name + "_old").count()) == (2, 3)

    def refuse(version):
        assert version.count() == 9
        raise catalog.CheckFailed("made up")

    with pytest.raises(catalog.CheckFailed):
        versions.publish(spark, spark.range(9).toDF("a"), name, refuse)
    assert spark.table(name).count() == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_changed_months_get_new_files(spark, scale):
    folder, (*earlier, last) = data_dir(scale), MONTH_TABLES
    db = workspace.fresh_database(spark)
    for month in earlier:
        catalog.write_table(tables.read_table(spark, folder, month), f"{db}.{month}")
    old = history.start_history(spark, db, earlier)
    before = Counter(map(tuple, spark.table(old).collect()))
    report = history.add_month(spark, db, last, tables.read_table(spark, folder, last), MONTH_TABLES).collect()
    after = Counter(map(tuple, spark.table(f"{db}.customers").collect()))
    full = repeats.dedup_events(tables.month_events(spark, folder)).select(*EVENT_COLUMNS, month_partitions.month_of())
    assert after == Counter(map(tuple, full.collect()))
    name = lambda r: r["month"].strftime("%Y-%m") if r["month"] else month_partitions.NO_MONTH
    of = lambda rows, month: Counter({r: n for r, n in rows.items() if r[-1] == month})
    assert {name(r) for r in report} == {r[-1] for r in before | after}
    for r in report:
        a, b = of(before, name(r)), of(after, name(r))
        assert (r["rows_before"], r["rows_after"], r["rewritten"]) == (a.total(), b.total(), a != b)
    # The older version can still be read.
    assert Counter(map(tuple, spark.table(old).collect())) == before
    assert not any(r["rewritten"] for r in history.add_month(spark, db, last, tables.read_table(spark, folder, last), MONTH_TABLES).collect())


def test_a_swap_replaces_a_view(spark):
    name = workspace.fresh_database(spark) + ".customers"
    versions.publish(spark, spark.range(5), name)
    catalog.publish(spark, spark.table(name).where("id > 0"), name)
    assert spark.table(name).count() == 4
    assert not catalog.exists(spark, name + "_old") and not catalog.exists(spark, name + "_stage")


def test_a_swap_keeps_a_view_as_backup(spark):
    name = workspace.fresh_database(spark) + ".customers"
    versions.publish(spark, spark.range(3), name)
    catalog.publish(spark, spark.table(name).where("id > 0"), name, keep_backup=True)
    assert (spark.table(name).count(), spark.table(name + "_old").count()) == (2, 3)
    catalog.publish(spark, spark.table(name).where("id > 1"), name, keep_backup=True)
    assert (spark.table(name).count(), spark.table(name + "_old").count()) == (1, 2)


def test_versions_are_packed_tightly(spark):
    name = f"{workspace.fresh_database(spark)}.packed"
    versions.publish(spark, spark.range(3), name)
    files = spark.table(name).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
