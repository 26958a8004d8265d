"""CSV records and typed rows from the raw lines of files.

Input is a DataFrame of lines: ``file_name``, ``line_no`` (1-based) and ``line`` (without its
line end). Dialect: comma separator, ``"`` quoting with ``""`` for a quote inside quotes,
quoted fields may hold commas and line breaks, blank lines outside quotes give no record.

Why not ``spark.read.csv``: it cannot report the line a record starts on, it binds several
files to one header by position, it knows a single NULL token, and with quoted line breaks
(``multiLine``) it reads each file in a single task. Here every line says for itself how it
ends, inside a quoted field or not, for both ways it may begin. Chaining these answers gives each
line's true beginning. That is done in two passes (per block of lines, then per file over whole
blocks) so that no window ever spans a whole file. Both passes start from one exchange of the
lines, so the files are read once.

A quote opens a field only as its first character; elsewhere in unquoted text, and after a
closing quote, characters are kept as they are. A field that is never closed ends with its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import casts

BLOCK_LINES = 100_000

# A quoted field's opening quote and text (doubled quotes inside).
# Possessive quantifiers keep the match linear on long quoted notes.
_QUOTED = r'"(?:[^"]++|"")*+'
# One field: a quoted field and what follows its closing quote, or text up to the next comma.
_FIELD_RE = rf',({_QUOTED}(?:"[^,]*)?|[^,]*)'


def _ends_inside(line: Column) -> Column:
    """1 if a quoted field is still open after ``line``, which starts with a new field, else 0."""
    rest = F.regexp_replace(line, rf'(^|,){_QUOTED}"[^,]*+', "$1")
    return F.when(line.contains('"'), rest.rlike('(^|,)"').cast("long")).otherwise(F.lit(0).cast("long"))


def _lines_with_records(lines: DataFrame, block_lines: int) -> DataFrame:
    """The lines of all records, with ``_rec``: the number of the line on which their record starts.

    Some lines end the same way however they begin (they fix the state), some turn it around, and
    the others leave it. So the state is that of the last fixing line, turned around once for every
    turning line since. Each block is worked out for both states that it may begin in.
    """
    # Everything below, the small table of blocks too, starts from this one exchange of whole lines.
    placed = lines.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block_lines))).repartition("file_name", "_blk")
    from_in = F.when(F.col("line").contains('"'), _ends_inside(F.concat(F.lit('"'), F.col("line"))))
    rows = placed.withColumn("_from_out", _ends_inside(F.col("line"))).withColumn("_from_in", F.coalesce(from_in, F.lit(1).cast("long")))
    turns = (F.col("_from_out") > F.col("_from_in")).cast("long")
    fixed = F.when(F.col("_from_out") == F.col("_from_in"), F.col("_from_out"))

    def chained(rows: DataFrame, keys: list[str], order: str, turned: Column, fixed: Column) -> DataFrame:
        """Adds the number of turns and the last fixed state (less the turns up to it) of earlier rows."""
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_turns", F.coalesce(F.sum(turned).over(before), F.lit(0).cast("long")))
        rows = rows.withColumn("_fix", F.when(fixed.isNotNull(), F.col(order) * 2 + (fixed + F.col("_turns")) % 2))
        return rows.withColumn("_fixed", F.max("_fix").over(before) % 2)

    within = chained(rows, ["file_name", "_blk"], "line_no", turns, fixed)
    up_to_here = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    for begin, name in enumerate(("_out", "_in")):
        inside = (F.coalesce("_fixed", F.lit(begin)) + F.col("_turns")) % 2 == 1
        starts = F.when(~inside & (F.col("line") != ""), F.col("line_no"))
        within = within.withColumn(name, F.struct(inside.alias("inside"), F.max(starts).over(up_to_here).alias("rec")))
    blocks = within.groupBy("file_name", "_blk").agg(
        F.sum(turns).alias("_all_turns"), (F.max("_fix") % 2).alias("_last"),
        F.max("_out.rec").alias("_last_out"), F.max("_in.rec").alias("_last_in"),
    )
    # a block with a fixing line fixes the state for the next block, others may turn it around
    last = (F.col("_last") + F.col("_all_turns")) % 2
    turned = F.when(F.col("_last").isNull(), F.col("_all_turns")).otherwise(0)
    blocks = chained(blocks, ["file_name"], "_blk", turned, last)
    blocks = blocks.withColumn("_begins_in", (F.coalesce("_fixed", F.lit(0)) + F.col("_turns")) % 2 == 1)
    before = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    open_rec = F.max(F.when(F.col("_begins_in"), F.col("_last_in")).otherwise(F.col("_last_out"))).over(before)
    # The lines are already partitioned by (file_name, _blk), so a sort-merge join moves only
    # the small table of blocks and leaves the lines where they are.
    blocks = blocks.select("file_name", "_blk", "_begins_in", open_rec.alias("_open_rec")).hint("merge")
    true = F.when(F.col("_begins_in"), F.col("_in")).otherwise(F.col("_out"))
    joined = within.join(blocks, ["file_name", "_blk"]).withColumn("_true", true)
    return joined.where(F.col("_true.inside") | (F.col("line") != "")).select(
        "file_name", "line_no", "line", F.coalesce("_true.rec", "_open_rec").alias("_rec")
    )


def split_fields(record: Column) -> Column:
    """The unquoted field texts of one record's text, in order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_RE), 1)
    quoted = lambda x: F.regexp_extract(x, f"^({_QUOTED})", 1)
    after = lambda x: F.regexp_extract(x, f'(?s)^{_QUOTED}"(.*)$', 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"'),
            F.concat(F.replace(F.substring(quoted(x), F.lit(2), F.length(x)), F.lit('""'), F.lit('"')), after(x)),
        ).otherwise(x),
    )


def records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per record: ``file_name``, ``line_no`` where it starts, ``fields``.

    The header is a record like any other. No NULL mapping happens here.
    """
    own = _lines_with_records(lines.select("file_name", F.col("line_no").cast("long"), "line"), block_lines)
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    whole = own.groupBy("file_name", F.col("_rec").alias("line_no")).agg(parts.alias("_parts"))
    return whole.select("file_name", "line_no", split_fields(F.array_join("_parts.line", "\n")).alias("fields"))


def headers(recs: DataFrame) -> DataFrame:
    """Each file's first record: ``file_name``, ``header_line``, ``header``."""
    first = F.min_by(F.struct("line_no", "fields"), F.col("line_no"))
    return recs.groupBy("file_name").agg(first.alias("_h")).select(
        "file_name", F.col("_h.line_no").alias("header_line"), F.col("_h.fields").alias("header")
    )


def data_records(recs: DataFrame) -> DataFrame:
    """Records after each file's header, with the header attached.

    The header table has one small row per file, as many as the file listing the driver
    already holds, so it is broadcast; the records themselves are never shuffled here.
    """
    return (
        recs.join(F.broadcast(headers(recs)), "file_name")
        .where(F.col("line_no") > F.col("header_line"))
        .drop("header_line")
    )


def field_of(column: str) -> Column:
    """The text of ``column`` in a record bound to its header by name, NULL if absent."""
    pos = F.array_position(F.col("header"), F.lit(column)).cast("int")
    return F.get(F.col("fields"), pos - 1)


def typed_rows(
    bound: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("file_name", "line_no")
) -> DataFrame:
    """Typed values of ``columns`` for header-bound records, by name.

    Known columns are cast as ``casts.cast_field`` says (failures become NULL); other columns
    keep their text after NULL-token mapping.
    """
    out = [F.col(c) for c in keep]
    for c in columns:
        out.append(casts.cast_field(c, field_of(c))[0].alias(c))
    return bound.select(*out)


def field_errors(bound: DataFrame, columns: Sequence[str] = casts.KNOWN_COLUMNS) -> DataFrame:
    """Fields that cannot be typed, and records longer than their header.

    Columns: ``file_name``, ``line_no`` (record start), ``column_name``, ``raw``; a long record
    gives one row with NULL ``column_name`` and ``raw``.
    """
    pairs = bound.select(
        "file_name",
        "line_no",
        F.posexplode("header").alias("_pos", "column_name"),
        "fields",
    ).where(F.col("column_name").isin(*columns))
    pairs = pairs.withColumn("raw", F.get(F.col("fields"), F.col("_pos")))
    ok = F.lit(True)
    for c in columns:
        ok = F.when(F.col("column_name") == c, casts.cast_field(c, F.col("raw"))[1]).otherwise(ok)
    bad_fields = pairs.where(F.col("raw").isNotNull() & ~ok).select(
        "file_name", "line_no", "column_name", "raw"
    )
    long_records = bound.where(F.size("fields") > F.size("header")).select(
        "file_name",
        "line_no",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("raw"),
    )
    return bad_fields.unionByName(long_records)
