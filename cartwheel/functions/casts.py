"""Typing CSV field text: NULL tokens, zoned times, ids, prices and session UUIDs.

Every parser is a built-in Column expression (regular expressions, ``try_`` casts), so it runs
inside Spark's generated code. Each returns a ``(value, ok)`` pair: ``ok`` is false when the
text is not a NULL token and cannot be typed; ``value`` is then NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StringType, TimestampType

# Field texts read as NULL: the default NULL markers of the pandas CSV reader, whole field,
# case-sensitive.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

_TIME_RE = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?( UTC|Z|[+-]\d{2}:\d{2})\s*$"
_DECIMAL_RE = r"^\s*([+-]?)0*(\d+)(?:\.(\d+))?\s*$"
_INTEGER_RE = r"^\s*([+-]?\d+)(?:\.0+)?\s*$"
_HEX = "[0-9a-fA-F]"
_UUID_BODY = (
    f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}|{_HEX}{{32}}"
)
_UUID_RE = rf"^\s*(?:\{{({_UUID_BODY})\}}|({_UUID_BODY}))\s*$"


def is_null_token(raw: Column) -> Column:
    """True when the whole field is one of ``NULL_TOKENS`` (or the field is missing)."""
    return raw.isNull() | raw.isin(*NULL_TOKENS)


def parse_time(raw: Column) -> Column:
    """The instant a time text names, or NULL.

    Accepts ``YYYY-MM-DD``, a space or ``T``, ``HH:MM:SS``, an optional fraction of 1 to 6
    digits, then `` UTC``, ``Z`` or an offset ``+HH:MM``/``-HH:MM``.
    """
    date = F.regexp_extract(raw, _TIME_RE, 1)
    clock = F.regexp_extract(raw, _TIME_RE, 2)
    frac = F.rpad(F.regexp_extract(raw, _TIME_RE, 3), 6, "0")
    zone = F.regexp_extract(raw, _TIME_RE, 4)
    offset = F.when(zone.isin(" UTC", "Z"), F.lit("+00:00")).otherwise(zone)
    text = F.concat(date, F.lit(" "), clock, F.lit("."), frac, offset)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(raw.rlike(_TIME_RE), parsed)


def parse_price(raw: Column) -> Column:
    """A decimal text rounded half away from zero to cents, NULL if over 8 integer digits.

    Half-up rounding to two decimals depends only on the third decimal, so the fraction is cut
    to three digits before the exact decimal cast; the result never passes through a float.
    """
    sign = F.regexp_extract(raw, _DECIMAL_RE, 1)
    whole = F.regexp_extract(raw, _DECIMAL_RE, 2)
    frac = F.rpad(F.substring(F.regexp_extract(raw, _DECIMAL_RE, 3), 1, 3), 3, "0")
    text = F.concat(sign, whole, F.lit("."), frac)
    exact = F.when(raw.rlike(_DECIMAL_RE) & (F.length(whole) <= 9), text.try_cast(DecimalType(12, 3)))
    rounded = F.round(exact, 2)
    return F.when(F.abs(rounded) < F.lit(100_000_000), rounded.cast(DecimalType(10, 2)))


def parse_integer(raw: Column, dtype: DataType = LongType()) -> Column:
    """An integer text (a zero fraction such as ``5.0`` allowed) that fits ``dtype``, or NULL.

    Digits go straight from text to the integer type, never through a floating value.
    """
    digits = F.regexp_extract(raw, _INTEGER_RE, 1)
    return F.when(raw.rlike(_INTEGER_RE), digits.try_cast(dtype))


def canonical_uuid(raw: Column) -> Column:
    """The lower-case, hyphenated 8-4-4-4-12 form of a UUID text, or NULL.

    Accepts 32 hex digits in any case, plain or hyphenated 8-4-4-4-12, optionally in braces.
    """
    body = F.concat(F.regexp_extract(raw, _UUID_RE, 1), F.regexp_extract(raw, _UUID_RE, 2))
    hexes = F.lower(F.regexp_replace(body, "-", ""))
    text = F.concat_ws(
        "-",
        F.substring(hexes, 1, 8),
        F.substring(hexes, 9, 4),
        F.substring(hexes, 13, 4),
        F.substring(hexes, 17, 4),
        F.substring(hexes, 21, 12),
    )
    return F.when(raw.rlike(_UUID_RE), text)


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    of_day = micros - day.cast("long") * F.lit(86_400_000_000)
    secs = (of_day / F.lit(1_000_000)).cast("long")
    frac = of_day - secs * F.lit(1_000_000)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_from_unix_date(day).cast("string"),
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
        frac,
    )


# How each known column is typed: (Spark type, parser, canonical text of the value).
def _typed(column: str) -> tuple[DataType, callable]:
    if column == "event_time":
        return TimestampType(), parse_time
    if column == "price":
        return DecimalType(10, 2), parse_price
    if column == "product_id":
        return IntegerType(), lambda c: parse_integer(c, IntegerType())
    if column in ("user_id", "category_id"):
        return LongType(), lambda c: parse_integer(c, LongType())
    if column == "user_session":
        return StringType(), canonical_uuid
    return StringType(), lambda c: c


KNOWN_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "price",
    "user_id",
    "user_session",
    "category_id",
    "category_code",
    "brand",
]


def column_type(column: str) -> DataType:
    """The Spark type a known column is loaded as; other columns stay text."""
    return _typed(column)[0]


def cast_field(column: str, raw: Column) -> tuple[Column, Column]:
    """``(value, ok)`` for the text of one field of ``column``.

    NULL tokens give ``(NULL, true)``. Unknown columns keep their text after NULL mapping.
    """
    _, parse = _typed(column)
    value = parse(raw)
    null = is_null_token(raw)
    return (
        F.when(null, F.lit(None)).otherwise(value).cast(column_type(column)),
        null | value.isNotNull(),
    )


def canonical_text(column: str, value: Column) -> Column:
    """A typed value written as text: times in UTC with six decimals, others as Spark casts."""
    if column == "event_time":
        return utc_text(value)
    return value.cast("string")
