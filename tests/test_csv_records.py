"""CSV records from raw lines, against Python's csv module as an independent reader."""

from __future__ import annotations

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.operators import csv_records
from cartwheel.plans import ingest
from cartwheel.sources import tables
from tests.conftest import data_dir


def python_records(file_lines: dict[str, list[str]]) -> set[tuple]:
    """(file_name, start line, fields) read by the csv module; blank lines give no record."""
    out = []
    for name, lines in file_lines.items():
        reader = csv.reader(io.StringIO("".join(line + "\n" for line in lines), newline=""))
        last = 0
        for fields in reader:
            start = last + 1
            last = reader.line_num
            if not fields:
                continue
            while start <= last and lines[start - 1] == "":
                start += 1
            out.append((name, start, tuple(f.replace("\r\n", "\n") for f in fields)))
    return out


def spark_records(spark, lines_df, block_lines=csv_records.BLOCK_LINES):
    return sorted(
        (r["file_name"], r["line_no"], tuple(r["fields"]))
        for r in csv_records.records(lines_df, block_lines).collect()
    )


def lines_df(spark, file_lines):
    rows = [(name, i + 1, line) for name, lines in file_lines.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# Made-up export text for the test: quoted commas, doubled quotes, quoted line breaks,
# blank lines inside and outside quotes, short and long rows.
ODD_FILE = [
    "a,b,c",
    '1,"x, y",3',
    '2,"say ""hi""",',
    "",
    '3,"two',
    'lines",4',
    '4,"with',
    "",
    'blank",5',
    "5,,",
    "6",
    "7,8,9,10",
    '"",""," "',
]


@pytest.mark.parametrize("block", [2, 3, 100_000])
def test_odd_file_matches_csv_module(spark, block):
    files = {"odd.csv": ODD_FILE, "other.csv": ["h", "1", "", '"a', 'b"']}
    assert spark_records(spark, lines_df(spark, files), block) == sorted(python_records(files))


@pytest.mark.parametrize("block", [2, 100_000])
def test_stray_quotes_match_csv_module(spark, block):
    # made-up files of random characters, most of them with quotes in odd places
    rnd = random.Random(4)
    files = {f"{i}.csv": ["".join(rnd.choices('ab,"', k=rnd.randrange(8))) for _ in range(6)] for i in range(400)}
    files |= {"inch.csv": ['5" pipe,x', "c,d", "e,f"], "after.csv": ['"ab"cd,e', "f,g"]}
    want = []
    for name, lines in files.items():
        want += [(name, tuple(r)) for r in csv.reader(io.StringIO("\n".join(lines), newline="")) if r]
    got = [(name, fields) for name, _, fields in spark_records(spark, lines_df(spark, files), block)]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_lines_match_csv_module(spark, scale):
    lines = tables.read_table(spark, data_dir(scale), "csv_lines")
    collected = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        collected.setdefault(r["file_name"], []).append(r["line"])
    assert spark_records(spark, lines.select("file_name", "line_no", "line"), 50) == sorted(python_records(collected))


def test_header_binding_by_name(spark):
    files = {"m.csv": ["b,a,extra", "2,1,x", "4"], "n.csv": ["a,b", "5,6,7"]}
    recs = csv_records.records(lines_df(spark, files))
    bound = csv_records.data_records(recs)
    got = sorted(
        ((r["file_name"], r["a"], r["b"])
         for r in bound.select("file_name", csv_records.field_of("a").alias("a"), csv_records.field_of("b").alias("b")).collect()),
        key=repr,
    )
    assert got == sorted([("m.csv", "1", "2"), ("m.csv", None, "4"), ("n.csv", "5", "6")], key=repr)
    errors = csv_records.field_errors(bound, ["a", "b"]).collect()
    assert [(r["file_name"], r["line_no"], r["column_name"]) for r in errors] == [("n.csv", 2, None)]
    assert bound.where(F.col("file_name") == "m.csv").count() == 2


def test_records_of_lines_filtered_by_their_own_records(spark):
    # Lines filtered by a result computed from their own records, then parsed again: the
    # nested plan must give the same records as parsing the lines directly.
    lines = tables.read_table(spark, data_dir("sf0.01"), "csv_lines").select("file_name", "line_no", "line")
    csv_only = lines.where(F.col("file_name").rlike(r"^[^/]*\.csv$"))
    bad = ingest.invalid_values(csv_only).select("file_name").distinct()
    kept = csv_only.join(bad, "file_name", "left_anti")
    nested = csv_records.data_records(csv_records.records(kept)).groupBy("file_name").count()
    direct = csv_records.data_records(csv_records.records(kept.checkpoint())).groupBy("file_name").count()
    assert sorted(nested.collect()) == sorted(direct.collect())
    assert nested.count() == 3


field_text = st.text(alphabet='ab ,"\n', max_size=6)


def render(field: str) -> str:
    needs_quotes = any(c in field for c in ',"\n') or field == ""
    return '"' + field.replace('"', '""') + '"' if needs_quotes and field else field


@settings(max_examples=25, deadline=None)
@given(
    records=st.lists(st.lists(field_text, min_size=1, max_size=4), min_size=1, max_size=8),
    blanks=st.lists(st.booleans(), min_size=8, max_size=8),
    block=st.sampled_from([1, 2, 5, 100]),
)
def test_random_text_matches_csv_module(spark, records, blanks, block):
    text = ""
    for i, rec in enumerate(records):
        text += ",".join(render(f) for f in rec) + "\n"
        if blanks[i]:
            text += "\n"
    lines = text.split("\n")[:-1]
    files = {"r.csv": lines}
    assert spark_records(spark, lines_df(spark, files), block) == sorted(python_records(files))


def test_lines_are_scanned_at_most_twice(spark):
    lines = tables.read_table(spark, data_dir("sf0.001"), "csv_lines")
    bound = csv_records.data_records(csv_records.records(lines))
    bound.collect()
    final = bound._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert 1 <= final.count("FileScan") <= 2
