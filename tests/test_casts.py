"""Typing of CSV field text."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import casts


def run(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_times(spark):
    texts = [
        "2022-10-01 00:00:00 UTC",
        "2022-10-01 02:00:01+02:00",
        "2022-09-30 19:00:02-05:00",
        "2022-10-01T00:00:03Z",
        " 2022-10-01 00:00:04.5 UTC ",
        "2022-10-01 00:00:04.123456 UTC",
        "2022-02-30 00:00:00 UTC",
        "2022-10-01 25:00:00 UTC",
        "2022-10-01 00:00:00",
        "yesterday",
    ]
    assert run(spark, casts.parse_time, texts) == [
        datetime(2022, 10, 1, 0, 0, 0),
        datetime(2022, 10, 1, 0, 0, 1),
        datetime(2022, 10, 1, 0, 0, 2),
        datetime(2022, 10, 1, 0, 0, 3),
        datetime(2022, 10, 1, 0, 0, 4, 500000),
        datetime(2022, 10, 1, 0, 0, 4, 123456),
        None,
        None,
        None,
        None,
    ]


def test_prices(spark):
    texts = ["1.005", "-1.005", "2.5", "12", "0.004", "99999999.99", "99999999.995", "100000000", "1,5", "abc", "+3.1", "007.10"]
    assert run(spark, casts.parse_price, texts) == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("2.50"),
        Decimal("12.00"),
        Decimal("0.00"),
        Decimal("99999999.99"),
        None,
        None,
        None,
        None,
        Decimal("3.10"),
        Decimal("7.10"),
    ]


def test_integers(spark):
    from pyspark.sql.types import IntegerType

    texts = ["5", "5.0", "5.00", "5.5", "2147483647", "2147483648", " -7 ", "1e3"]
    assert run(spark, lambda c: casts.parse_integer(c, IntegerType()), texts) == [5, 5, 5, None, 2147483647, None, -7, None]
    assert run(spark, casts.parse_integer, ["1500000000000000001", "9223372036854775808"]) == [1500000000000000001, None]


def test_uuids(spark):
    canonical = "00000000-0000-4000-8000-00000000000a"
    texts = [
        canonical,
        canonical.upper(),
        canonical.replace("-", ""),
        "{" + canonical + "}",
        " " + canonical + " ",
        canonical[:-1] + "x",
        canonical.replace("-", "", 1),
        canonical + "0",
    ]
    assert run(spark, casts.canonical_uuid, texts) == [canonical] * 5 + [None] * 3


@pytest.mark.parametrize("token", casts.NULL_TOKENS)
def test_null_tokens_are_null_and_ok(spark, token):
    df = spark.createDataFrame([(token,)], "raw string")
    value, ok = casts.cast_field("price", F.col("raw"))
    row = df.select(value.alias("v"), ok.alias("ok")).first()
    assert row["v"] is None and row["ok"] is True


def test_null_tokens_are_case_sensitive(spark):
    df = spark.createDataFrame([("Null",)], "raw string")
    value, ok = casts.cast_field("price", F.col("raw"))
    assert df.select(ok).first()[0] is False


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([("2022-10-01 02:00:01.5+02:00",)], "raw string")
    text = df.select(casts.utc_text(casts.parse_time(F.col("raw")))).first()[0]
    assert text == "2022-10-01 00:00:01.500000"
