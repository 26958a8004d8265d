"""Previous-event lookup and removal of repeated events.

The rule: within one key (five columns, NULL equal to NULL), order rows by time with NULL
times last. A row's predecessor is the row just before it in that order, kept or not. A row
is a repeat when its time is at most one second after its predecessor's. The first NULL-time
row of a key that has timed rows is a repeat too; later NULL-time rows are not.

How it runs at scale. A plain ``lag`` over ``Window.partitionBy(key)`` puts a whole key in
one task, and one key (a crawler session on a hot product) or one group of exact copies can
hold a large share of all rows. So:

1. Exact copies are counted first with an aggregation, which Spark combines on the map side
   before the shuffle; a group of copies becomes one row per input split (or one row).
2. The window runs per (key, time bucket), so a hot key spreads over many tasks. A row whose
   predecessor lies in an earlier bucket is handled in one of two ways:
   * near lookups (is the predecessor within one second?) copy the last second of each bucket
     into the next bucket, which costs a 1/60 share of extra rows for 60 s buckets;
   * exact lookups (the predecessor at any distance) take the latest time of the key's
     previous non-empty bucket from a small per-bucket table.

Both ways are exact; no row is sampled or dropped to avoid skew.

Most keys never have two rows close to each other. Where the input is stored, so that reading it again
is cheap, ``split_crowded`` finds these keys from hashes first. Their rows then go through no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from cartwheel.schema import EVENT_COLUMNS, EVENT_KEY, TIME

KEY = "_key"
T = "_t"
N = "_n"
PART = "_part"
BUCKET = "_bucket"
PREV = "_prev"

DEFAULT_BUCKET_SECONDS = 60
MICROS = 1_000_000


def epoch_micros(df: DataFrame, time: str) -> Column:
    """Microseconds since 1970-01-01 for a zoned or zoneless timestamp column."""
    if isinstance(df.schema[time].dataType, TimestampNTZType):
        origin = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return ((F.col(time) - origin).cast("decimal(20,6)") * MICROS).cast("long")
    return F.unix_micros(F.col(time))


def gap_seconds(later: Column, earlier: Column) -> Column:
    """Exact seconds from ``earlier`` to ``later`` with the microsecond fraction."""
    return (later - earlier).cast("decimal(20,6)")


UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed(df: DataFrame, column: str) -> Column:
    """The column as shuffles carry it: a canonical UUID as 16 bytes instead of 36 characters.

    Other text gets a first byte of 0. Text of 15 bytes would then be as long as a UUID, so it gets two of 1.
    Values are equal exactly if they were equal before; ``unpacked`` gives them back.
    """
    text = F.col(column)
    if df.schema[column].dataType != StringType():
        return text
    size = F.octet_length(text)
    marked = F.concat(F.when(size == 15, F.lit(b"\1\1")).otherwise(F.lit(b"\0")), text.cast("binary"))
    return F.when((size == 36) & text.rlike(UUID), F.unhex(F.translate(text, "-", ""))).otherwise(marked)


def unpacked(df: DataFrame, column: str, packed: str) -> Column:
    """The values of ``df[column]`` from those of ``packed``."""
    value = F.col(packed)
    if df.schema[column].dataType != StringType():
        return value.alias(column)
    digits = F.lower(F.hex(value))
    uuid = F.concat_ws("-", *[F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    rest = lambda start: F.substring(value, start, 2**31 - 1).cast("string")
    text = F.when(F.substring(value, 1, 1) == F.lit(b"\0"), rest(2)).otherwise(rest(3))
    return F.when(F.octet_length(value) == 16, uuid).otherwise(text).alias(column)


def floor_div(value: Column, divisor: int) -> Column:
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def _tie_groups(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    order: Sequence[str],
    split: bool,
) -> DataFrame:
    """All rows counted per (key, time, order columns, input split), in one aggregation.

    Timed rows are split by input partition only when ``split``; NULL-time rows always are, so
    that expanding a count back into rows never exceeds one input split. Every later step
    reads this one aggregate, so the input is scanned once and Spark reuses its shuffle.
    """
    part = F.spark_partition_id()
    split_col = part if split else F.when(F.col(time).isNull(), part).otherwise(F.lit(-1))
    cols = [F.struct(*[packed(df, c).alias(c) for c in key]).alias(KEY), F.col(time).alias(T)]
    cols += [F.col(c) for c in order] + [split_col.alias(PART)]
    grouping = [KEY, T, *order, PART]
    return df.select(*cols).groupBy(*grouping).agg(F.count(F.lit(1)).alias(N))


def _timed(groups: DataFrame) -> DataFrame:
    return groups.where(F.col(T).isNotNull())


def _branch(groups: DataFrame, timed: bool) -> DataFrame:
    """Timed or NULL-time groups, as a filter that refers to the aggregate's count.

    A filter on the time alone would be pushed below the aggregation into the scan, giving
    each branch its own scan; referring to ``_n`` keeps it above, so branches share one
    aggregation and Spark reuses its shuffle.
    """
    side = F.col(T).isNotNull() if timed else F.col(T).isNull()
    return groups.where(F.coalesce(F.when(side, F.col(N)), F.lit(0)) > 0)


def _order_columns(order: Sequence[str], split: bool) -> list[Column]:
    return [F.col(T).asc()] + [F.col(c).asc_nulls_last() for c in order] + [F.col(PART).asc()]


def _near_predecessors(
    groups: DataFrame,
    micros: Callable[[str], Column],
    order: Sequence[str],
    split: bool,
    reach_micros: int,
    bucket_seconds: int,
    lagged: Sequence[str] = (),
) -> DataFrame:
    """Adds the predecessor time of each group's first row when it lies within reach.

    ``_prev`` is NULL when the predecessor is more than ``reach`` earlier or absent. Every
    other row of a group has the group's own time as predecessor. ``micros`` gives a time column's
    microseconds; they are found again after the shuffle, which then carries two columns less.
    """
    bucket_micros = bucket_seconds * MICROS
    if bucket_micros <= reach_micros:
        raise ValueError("bucket_seconds must exceed the reach")
    own = floor_div(micros(T), bucket_micros)
    # Rows in the last `reach` of a bucket are also placed in the next bucket.
    near_end = (own + 1) * F.lit(bucket_micros) - micros(T) <= F.lit(reach_micros)
    g = groups.withColumn(BUCKET, F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
    w = Window.partitionBy(KEY, BUCKET).orderBy(*_order_columns(order, split))
    g = g.withColumn(PREV, F.lag(T).over(w))
    for c in lagged:
        g = g.withColumn("_prev_" + c, F.lag(c).over(w))
    g = g.where(F.col(BUCKET) == own)
    within = micros(T) - micros(PREV) <= F.lit(reach_micros)
    return g.withColumn(PREV, F.when(within, F.col(PREV)))


NULL_BUCKET = 2**62
#: Number of marks that keys are hashed to; a table of them all is small enough to broadcast.
MARKS = 2**20


def _exact_predecessors(
    groups: DataFrame,
    micros: Column,
    order: Sequence[str],
    split: bool,
    bucket_seconds: int,
) -> DataFrame:
    """Adds the exact predecessor time of each group's first row, at any distance.

    NULL-time groups form one more bucket after all timed ones, so the first of them gets the
    key's latest timed time from the per-bucket table and the others get NULL.
    """
    bucket = F.coalesce(floor_div(micros, bucket_seconds * MICROS), F.lit(NULL_BUCKET))
    # One exchange serves the window and the table of latest times below.
    g = groups.withColumn(BUCKET, bucket).repartition(KEY, BUCKET)
    w = Window.partitionBy(KEY, BUCKET).orderBy(*_order_columns(order, split))
    g = g.withColumn(PREV, F.lag(T).over(w)).withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    # Latest time per (key, bucket), then per bucket the latest time of the key's previous
    # non-empty bucket: a table with one row per (key, bucket), far smaller than the rows.
    # Referring to the count keeps this on top of the shared aggregation (Spark would
    # otherwise drop that aggregation as redundant here and scan the input again), and
    # referring to the input split, too, lets Spark reuse the exchange.
    always = (F.col(N) > 0) & (F.col(PART) >= -1)
    latest = g.groupBy(KEY, BUCKET).agg(F.max(F.when(always, F.col(T))).alias("_bucket_max"))
    by_bucket = Window.partitionBy(KEY).orderBy(BUCKET)
    earlier = latest.select(KEY, BUCKET, F.lag("_bucket_max").over(by_bucket).alias("_earlier"))
    earlier = earlier.where(F.col("_earlier").isNotNull())
    # One left join for all rows keeps a single pass over the windowed rows (already
    # partitioned by key and bucket); only the first row of a bucket takes `_earlier`.
    joined = g.join(earlier, [KEY, BUCKET], "left")
    prev = F.when(F.col("_first_in_bucket"), F.col("_earlier")).otherwise(F.col(PREV))
    return joined.withColumn(PREV, prev).drop("_earlier", "_first_in_bucket")


def _null_time_groups(groups: DataFrame, order: Sequence[str]) -> DataFrame:
    """NULL-time groups of ``_tie_groups`` with ``_first`` and ``_key_max``.

    ``_first`` marks the group holding the key's first NULL-time row and ``_key_max`` is the
    key's latest non-NULL time (NULL when the key has no timed row). Latest times are found before
    the shuffle, so each task sends one row for a key, however many events it has. Only keys that share
    a mark with a key of NULL-time rows are sent at all.
    """
    nulls = _branch(groups, timed=False)
    first = Window.partitionBy(KEY).orderBy(*[F.col(c).asc_nulls_last() for c in order], PART)
    nulls = nulls.withColumn("_first", F.row_number().over(first) == 1)
    # Never NULL, so the join below adds no filter that would give each side a scan of its own.
    mark = F.xxhash64(KEY).bitwiseAND(F.lit(MARKS - 1)).alias("_mark")
    # Referring to the count lets Spark reuse the exchange of the NULL-time groups.
    marks = nulls.where(F.when(F.col("_first"), F.col(N)) > 0).select(mark).distinct()
    timed = _branch(groups, timed=True).select("*", mark).join(F.broadcast(marks), "_mark", "left_semi")
    latest = timed.groupBy(KEY).agg(F.max(T).alias("_key_max"))
    return nulls.join(latest, KEY, "left")


def _expand(df: DataFrame, count: Column, start: int = 1) -> DataFrame:
    """One output row per unit of ``count`` (bounded by one input split's rows)."""
    return df.where(count >= start).withColumn("_i", F.explode(F.sequence(F.lit(start), count)))


def _unpack(df: DataFrame, key: Sequence[str], time: str, time_col: Column | None = None) -> list[Column]:
    time_col = F.col(T) if time_col is None else time_col
    return [time_col.alias(time)] + [unpacked(df, c, f"{KEY}.{c}") for c in key]


def _extras(df: DataFrame, key: Sequence[str], time: str) -> list[str]:
    return [c for c in df.columns if c not in set(key) | {time}]


def dedup_events(
    df: DataFrame,
    key: Sequence[str] = EVENT_KEY,
    time: str = TIME,
    reach_seconds: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Keeps each row that has no predecessor or follows it by more than ``reach_seconds``.

    Columns other than the key and time are carried through and, when rows tie on key and
    time, decide which one is kept (ascending, NULLs last); ``order`` overrides that list.
    The output has the input's columns in the input's order.
    """
    extras = _extras(df, key, time) if order is None else list(order)
    unknown = [c for c in df.columns if c not in set(key) | {time} | set(extras)]
    if unknown:
        raise ValueError(f"columns neither key, time nor tie-break: {unknown}")
    groups = _tie_groups(df, key, time, extras, split=False)
    timed = _branch(groups, timed=True)
    near = _near_predecessors(
        timed, micros_of(df, time), extras, False, reach_seconds * MICROS, bucket_seconds
    )
    kept_timed = near.where(F.col(PREV).isNull()).select(
        *_unpack(df, key, time), *[F.col(c) for c in extras]
    )
    nulls = _null_time_groups(groups, extras)
    kept_count = F.col(N) - F.when(F.col("_first") & F.col("_key_max").isNotNull(), 1).otherwise(0)
    kept_null = _expand(nulls, kept_count).select(
        *_unpack(df, key, time, F.lit(None).cast(df.schema[time].dataType)),
        *[F.col(c) for c in extras],
    )
    return kept_timed.unionByName(kept_null).select(*df.columns)


def micros_of(source: DataFrame, time: str) -> Callable[[str], Column]:
    """A function that gives the epoch microseconds of a column typed like ``source[time]``."""
    if isinstance(source.schema[time].dataType, TimestampNTZType):
        origin = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return lambda column: ((F.col(column) - origin).cast("decimal(20,6)") * MICROS).cast("long")
    return lambda column: F.unix_micros(F.col(column))


def previous_event_time(
    df: DataFrame,
    key: Sequence[str] = EVENT_KEY,
    time: str = TIME,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    prev_name: str = "prev_event_time",
) -> DataFrame:
    """Every input row with the time of its predecessor in ``prev_name``.

    Input columns must be the key and time; the output has them in input order followed by
    ``prev_name``, one row per input row.
    """
    extras = _extras(df, key, time)
    if extras:
        raise ValueError(f"previous_event_time takes only key and time columns, not {extras}")
    groups = _tie_groups(df, key, time, (), split=True)
    exact = _exact_predecessors(groups, micros_of(df, time)(T), (), True, bucket_seconds)
    rows = _expand(exact, F.col(N)).select(
        *_unpack(df, key, time),
        F.when(F.col("_i") == 1, F.col(PREV)).otherwise(F.col(T)).alias(prev_name),
    )
    return rows.select(*df.columns, prev_name)


def with_gap_seconds(
    df: DataFrame,
    key: Sequence[str] = EVENT_KEY,
    time: str = TIME,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``previous_event_time`` plus ``gap_seconds``, the exact gap as decimal(20,6)."""
    prev = previous_event_time(df, key, time, bucket_seconds)
    return prev.withColumn("gap_seconds", gap_seconds(F.col(time), F.col("prev_event_time")))


#: Keys are marked in this many words of 64 bits, few enough to broadcast at any size of the input.
MARK_WORDS = 2**21


def split_marked(df: DataFrame, hashes: DataFrame, key: Sequence[str] = EVENT_KEY) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts without a shuffle: keys that may be among ``hashes``, and keys that surely aren't.

    ``hashes`` holds ``F.hash`` of the wanted keys in ``_hash``. Keys whose marks meet are in the first part, too.
    """
    word = lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(MARK_WORDS - 1))
    bits = F.bit_or(F.expr("shiftleft(1L, _hash & 63)")).alias("_bits")
    words = hashes.groupBy(word(F.col("_hash")).alias("_word")).agg(bits)
    own = df.withColumn("_hash", F.hash(*key)).withColumn("_word", word(F.col("_hash")))
    marked = own.join(F.broadcast(words), "_word", "left")
    found = F.coalesce(F.getbit("_bits", F.col("_hash").bitwiseAND(F.lit(63))) == 1, F.lit(False))
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)


def split_crowded(
    df: DataFrame,
    key: Sequence[str] = EVENT_KEY,
    time: str = TIME,
    reach_seconds: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: keys that may have repeats, and keys that have none. Keys are never torn apart.

    Only a hash of the key and a time bucket is shuffled to tell them apart. A key is crowded if two of its
    rows fall into one bucket, which also takes the last ``reach_seconds`` of the bucket before, or if one
    has no time. Keys whose hashes meet count as crowded too, so the first part can be larger than needed
    but lacks no repeat. ``df`` is read once for the marks and once for each part.
    """
    micros, size = micros_of(df, time)(time), bucket_seconds * MICROS
    own = floor_div(micros, size)
    near_end = (own + 1) * F.lit(size) - micros <= F.lit(reach_seconds * MICROS)
    bucket = F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))).alias(BUCKET)
    cells = df.select(F.hash(*key).alias("_hash"), bucket).groupBy("_hash", BUCKET).agg(F.count(F.lit(1)).alias(N))
    crowded = cells.where((F.col(N) > 1) | F.col(BUCKET).isNull())
    return split_marked(df, crowded.select("_hash"), key)


def dedup_stored_events(
    df: DataFrame, key: Sequence[str] = EVENT_KEY, time: str = TIME, order: Sequence[str] | None = None
) -> DataFrame:
    """``dedup_events`` for input that is cheap to read three times: only crowded keys are shuffled."""
    crowded, lone = split_crowded(df, key, time)
    return lone.unionByName(dedup_events(crowded, key, time, order=order))


def near_duplicate_pairs(
    df: DataFrame,
    key: Sequence[str] = EVENT_KEY,
    time: str = TIME,
    reach_seconds: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Rows whose predecessor is at most ``reach_seconds`` earlier, one per input row.

    Columns: event_time, prev_event_time, the key columns, then time_diff_seconds; the
    caller projects what it needs. ``extra`` names key columns kept beyond the default.
    """
    timed = _timed(_tie_groups(df, key, time, (), split=True))
    near = _near_predecessors(
        timed, micros_of(df, time), (), True, reach_seconds * MICROS, bucket_seconds
    )
    first = near.where(F.col(PREV).isNotNull()).select(
        *_unpack(df, key, time), F.col(PREV).alias("prev_" + time)
    )
    copies = _expand(near, F.col(N), start=2).select(
        *_unpack(df, key, time), F.col(T).alias("prev_" + time)
    )
    pairs = first.unionByName(copies)
    return pairs.withColumn(
        "time_diff_seconds", gap_seconds(F.col(time), F.col("prev_" + time))
    ).select(time, "prev_" + time, *key, "time_diff_seconds")


def count_near_pairs(
    df: DataFrame,
    key: Sequence[str] = EVENT_KEY,
    time: str = TIME,
    reach_seconds: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row, ``near_pairs``: how many rows ``near_duplicate_pairs`` would list."""
    timed = _timed(_tie_groups(df, key, time, (), split=False))
    near = _near_predecessors(
        timed, micros_of(df, time), (), False, reach_seconds * MICROS, bucket_seconds
    )
    pairs = F.col(N) - 1 + F.when(F.col(PREV).isNotNull(), 1).otherwise(0)
    return near.agg(F.coalesce(F.sum(pairs), F.lit(0)).cast("long").alias("near_pairs"))


def near_pairs_across(
    df: DataFrame,
    source: str,
    rank: str,
    key: Sequence[str] = EVENT_KEY,
    time: str = TIME,
    reach_seconds: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Near pairs whose two rows come from different sources.

    Rows tied on key and time are ordered by ``rank`` (the source's position). Copies within
    one source are never across sources, so only each group's first row can qualify.
    """
    timed = _timed(_tie_groups(df, key, time, [rank, source], split=False))
    near = _near_predecessors(
        timed,
        micros_of(df, time),
        [rank, source],
        False,
        reach_seconds * MICROS,
        bucket_seconds,
        lagged=[source],
    )
    across = near.where(F.col(PREV).isNotNull() & (F.col("_prev_" + source) != F.col(source)))
    return across.select(
        F.col(T).alias(time),
        F.col(PREV).alias("prev_" + time),
        F.col(source),
        F.col("_prev_" + source).alias("prev_" + source),
        *[unpacked(df, c, f"{KEY}.{c}") for c in key],
        gap_seconds(F.col(T), F.col(PREV)).alias("time_diff_seconds"),
    )


def repeats_but_for(
    df: DataFrame,
    column: str,
    key: Sequence[str],
    time: str = TIME,
    reach_seconds: int = 1,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Rows that repeat the row just before them within ``reach_seconds``, but for ``column``.

    Rows with equal ``key`` (NULL equals NULL) are ordered by time and then ``column``, NULLs last;
    NULL differs from any value. Rows without a time neither count nor are looked at.
    """
    timed = _timed(_tie_groups(df, key, time, [column], split=False))
    near = _near_predecessors(
        timed, micros_of(df, time), [column], False, reach_seconds * MICROS, bucket_seconds, lagged=[column]
    )
    # Copies follow a row with the same value, so only the first row of each group can differ.
    changed = near.where(F.col(PREV).isNotNull() & ~F.col("_prev_" + column).eqNullSafe(F.col(column)))
    return changed.select(*_unpack(df, key, time), column)


def exact_duplicate_groups(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Groups of rows equal in all ``columns`` (NULLs together) that occur more than once."""
    ordered = [c for c in columns if c != TIME] + ([TIME] if TIME in columns else [])
    return (
        df.select(*[packed(df, c).alias(c) for c in ordered])
        .groupBy(*ordered)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select(*[unpacked(df, c, c) for c in ordered], "count")
    )
