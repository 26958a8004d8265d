"""Repairs of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. The
cheapest edits that make one are found by dynamic programming over (turn, role before it). Working
backward, only the cost vectors at every square-root-th turn are stored; walking forward, a block's
vectors are worked out again from the next stored one, and at each turn the first letter (D, I, K, R)
on a cheapest path is taken, which gives the least of all cheapest edit strings.

Turns are sorted over the whole table, so a very long conversation lies in several partitions. The
parts that a partition's border cuts are joined by their costs from each role to each role: four
vectors for each border, which the driver adds up. No task needs a whole conversation but to write its
checksum, which reads it as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from math import inf, isqrt
from operator import and_
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: Roles before a turn: none yet, system, user, assistant. What may follow each, and what an edit puts there.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
WANTED = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of inserting what is missing after the last turn.
AT_END = [0, 2 * INSERT, INSERT, 0]
SOUND_PAIRS = {"su", "ua", "au"}
WHITE = " \t\n\v\f\r"
#: About how many bytes a batch of result rows has.
CHUNK = 1 << 20


class Turn(NamedTuple):
    """What the edits depend on. ``repeats`` copies follow the turn, which must go."""

    initial: str
    must_go: bool
    cut_off: bool
    repeats: int = 0


def costs_before(turn: Turn, after: list[float]) -> list[float]:
    """Least cost from each role before ``turn`` to the end, given the costs behind it."""
    after = [cost + DELETE * turn.repeats for cost in after]
    plain = []
    for state in range(4):
        best = DELETE + after[state]
        if not turn.must_go:
            stay = CUT_OFF if turn.cut_off else 0
            best = min(best, REROLE + stay + after[WANTED[state]])
            if turn.initial in FOLLOWS[state]:
                best = min(best, KEEP + stay + after[FOLLOWS[state][turn.initial]])
        plain.append(best)
    user, assistant = min(plain[USER], INSERT + plain[ASSISTANT]), min(plain[ASSISTANT], INSERT + plain[USER])
    return [min(plain[START], INSERT + user), min(plain[SYSTEM], INSERT + user), user, assistant]


def costs_through(turns: list[Turn], after: list[float]) -> list[float]:
    for turn in reversed(turns):
        after = costs_before(turn, after)
    return after


def _choose(turn: Turn, state: int, here: list[float], after: list[float]) -> tuple[str, int]:
    """The least letters on a cheapest path over ``turn``, and the role behind it."""
    out, behind = "", [cost + DELETE * turn.repeats for cost in after]
    stay = CUT_OFF if turn.cut_off else 0
    while here[state] != DELETE + behind[state]:
        kept = None if turn.must_go else FOLLOWS[state].get(turn.initial)
        if here[state] == INSERT + here[WANTED[state]]:
            out, state = out + "I", WANTED[state]
        elif kept is not None and here[state] == KEEP + stay + behind[kept]:
            return out + "K" + "D" * turn.repeats, kept
        else:
            return out + "R" + "D" * turn.repeats, WANTED[state]
    return out + "D" + "D" * turn.repeats, state


def edits(turns: list[Turn], state: int = START, after: list[float] = AT_END, last: bool = True) -> tuple[list[str], int]:
    """The least of the cheapest edit strings, by turn, and the role behind the last turn.

    ``state`` is the role before the turns and ``after`` the costs behind them. If they are the
    ``last`` of their conversation, one more string has what is inserted at the end.
    """
    step = isqrt(len(turns)) + 1
    stored = {len(turns): after}
    for i in range(len(turns) - 1, -1, -1):
        after = costs_before(turns[i], after)
        if i % step == 0:
            stored[i] = after
    out = []
    for start in range(0, len(turns), step):
        end = min(start + step, len(turns))
        block = [stored[end]]
        for turn in reversed(turns[start:end]):
            block.append(costs_before(turn, block[-1]))
        for turn in turns[start:end]:
            here = block.pop()
            letters, state = _choose(turn, state, here, block[-1])
            out.append(letters)
    if last:
        missing = AT_END[state] // INSERT
        out.append("I" * missing)
        state = ASSISTANT if missing else state
    return out, state


@dataclass
class Piece:
    """The turns of one conversation that lie in one partition, and what its report needs of them."""

    conv: Any
    turns: list[Turn] = field(default_factory=list)
    rows: list[tuple[str, str]] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0

    def add(self, number: int | None, role: str, text: str, copies: int, first: bool) -> None:
        last = text.rstrip(WHITE)[-1:]
        fresh = bool(last) and first
        cut_off = fresh and last not in ".!?"
        if not last:
            self.blank += copies
        else:
            self.duplicate += copies - first
        self.truncated += cut_off
        self.illegal += copies - 1 + bool(self.turns and self.turns[-1].initial + role[:1] not in SOUND_PAIRS)
        self.turns.append(Turn(role[:1], not fresh, cut_off, copies - 1))
        self.rows.append((role, text))
        if number is not None and number not in self.numbers[-1:]:
            self.numbers.append(number)

    def cost(self, letters: list[str]) -> int:
        price = {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}
        stay = sum(turn.cut_off and not by_turn.startswith("D") for turn, by_turn in zip(self.turns, letters))
        return sum(price[letter] * by_turn.count(letter) for by_turn in letters for letter in price) + CUT_OFF * stay

    def repaired(self, letters: list[str], state: int) -> Iterator[str]:
        """The repaired turns as ``role:text``."""
        for i, by_turn in enumerate(letters):
            for letter in by_turn.rstrip("D"):
                role, text = self.rows[i] if letter != "I" else ("", "")
                state = FOLLOWS[state][role[:1]] if letter == "K" else WANTED[state]
                yield f"{role if letter == 'K' else NAMES[state]}:{text}"


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for conv, found in groupby(rows, key=lambda row: row[0]):
        piece = Piece(conv)
        for _, *row in found:
            piece.add(*row)
        yield piece


def _by_task(table: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that ``make`` gives for each partition: conv_id, then ``columns``."""
    schema = T.StructType([T.StructField("conv_id", table.schema["conv_id"].dataType), *T.StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for row in make(batches):
            waiting.append(dict(zip(schema.names, row)))
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size > CHUNK:
                yield pa.RecordBatch.from_pylist(waiting, schema=arrow)
                waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, schema=arrow)

    return table.mapInArrow(run, schema)


def _sorted(turns: DataFrame) -> DataFrame:
    """Distinct rows with their copies, marked where no earlier turn has their role and text; in order."""
    words = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    ).withColumn("digest", F.sha2("text", 256))
    distinct = words.groupBy("conv_id", "turn", "role", "digest").agg(F.max("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    # Turns without a number come first: false is less than true.
    when = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("number"))
    firsts = words.groupBy("conv_id", "role", "digest").agg(F.min(when).alias("when")).select(
        "conv_id", F.when(F.col("when.known"), F.col("when.number")).alias("turn"), "role", "digest", F.lit(True).alias("first")
    )
    same = reduce(and_, [distinct[c].eqNullSafe(firsts[c]) for c in ("conv_id", "turn", "role", "digest")])
    marked = distinct.join(firsts, same, "left").select(
        *[distinct[c] for c in ("conv_id", "turn", "role", "text", "copies")], F.coalesce("first", F.lit(False)).alias("first")
    )
    order = ["conv_id", "turn", "role", "text"]
    return marked.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()


def _borders(ordered: DataFrame) -> dict[tuple[int, Any], tuple[int, list[float], bool]]:
    """For each piece of a conversation that a partition's border cuts: the role before it, the costs
    behind it, and whether it is the last.

    A partition has at most two such pieces: those of its first and its last conversation.
    """

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first = last = None
        for piece in _pieces(batches):
            first, last = first or piece, piece
        for piece in [first, last] if first is not last else [first] if first else []:
            through = [costs_through(piece.turns, [0 if s == t else inf for s in range(4)]) for t in range(4)]
            yield piece.conv, TaskContext.get().partitionId(), through

    by_conv: dict[Any, list] = {}
    for row in sorted(_by_task(ordered, ways, "part int, through array<array<double>>").collect(), key=lambda row: row["part"]):
        by_conv.setdefault(row["conv_id"], []).append(row)
    behind = {}
    for conv, rows in by_conv.items():
        after = AT_END
        for row in reversed(rows if len(rows) > 1 else []):
            behind[row["part"], conv] = (after, row is rows[-1])
            after = [min(costs[s] + after[t] for t, costs in enumerate(row["through"])) for s in range(4)]
    if not behind:
        return {}

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        for piece in _pieces(batches):
            if (part, piece.conv) in behind:
                yield piece.conv, part, [edits(piece.turns, state, *behind[part, piece.conv])[1] for state in range(4)]

    state, out = {}, {}
    for row in sorted(_by_task(ordered, leads, "part int, to array<int>").collect(), key=lambda row: row["part"]):
        place, before = (row["part"], row["conv_id"]), state.get(row["conv_id"], START)
        out[place] = (before, *behind[place])
        state[row["conv_id"]] = row["to"][before]
    return out


PIECES = (
    "part int, chunk int, blank long, duplicate long, truncated long, illegal long, cost long, numbers long, "
    "first_number long, last_number long, first_role string, last_role string, audit string, text string, sha256 string"
)
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost", "numbers"]


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One row for each conversation from its pieces, in order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv, found in groupby(rows, key=lambda row: row["conv_id"]):
        total, audit, digest, known = dict.fromkeys(COUNTS, 0), [], hashlib.sha256(), None
        lowest = highest = role = None
        started = False
        for row in found:
            for name in COUNTS:
                total[name] += row[name] or 0
            audit.append(row["audit"] or "")
            known = known or row["sha256"]
            if row["text"] is not None:
                digest.update(("\n" if started else "").encode() + row["text"].encode())
                started = True
            if row["first_role"] is not None:
                total["illegal"] += role is not None and role + row["first_role"] not in SOUND_PAIRS
                role = row["last_role"]
            if row["first_number"] is not None:
                total["numbers"] -= row["first_number"] == highest
                lowest = row["first_number"] if lowest is None else lowest
                highest = row["last_number"]
        gaps = 0 if lowest is None else highest - lowest + 1 - total["numbers"]
        yield conv, gaps, *[total[name] for name in COUNTS[:5]], "".join(audit), known or digest.hexdigest()


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that make it sound.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as a blank. Turns are taken by
    number, those without one first, equal numbers by role and text. A turn's first fault counts: blank,
    duplicate (role and text seen earlier) or truncated (doesn't end in ``.``, ``!`` or ``?``). Blank and
    duplicate turns must go. Deleting costs 4, a new role 3, an inserted turn 3, a truncated turn that
    stays 3. ``audit`` has a letter for each edit: D (delete), I (insert), K (keep), R (new role).

    ``gaps`` counts missing turn numbers and ``illegal`` the neighbours whose roles can't follow each
    other. ``repaired_sha256`` is the checksum of the repaired turns, one ``role:text`` a line. Rows with a
    null conv_id are one conversation. With ``conversations``, every conv_id in it gets a row, also
    without turns: zeros, an empty audit and the checksum of nothing. Other columns are ignored.
    """
    ordered = _sorted(turns)
    borders = _borders(ordered)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        for piece in _pieces(batches):
            cut = (part, piece.conv) in borders
            state, after, last = borders.get((part, piece.conv), (START, AT_END, True))
            letters, _ = edits(piece.turns, state, after, last)
            counts = [piece.blank, piece.duplicate, piece.truncated, piece.illegal, piece.cost(letters), len(piece.numbers)]
            ends = [*(piece.numbers[:1] or [None]), *(piece.numbers[-1:] or [None]), piece.turns[0].initial, piece.turns[-1].initial]
            lines = piece.repaired(letters, state)
            digest = None if cut else hashlib.sha256("\n".join(lines).encode()).hexdigest()
            yield piece.conv, part, 0, *counts, *ends, "".join(letters), None, digest
            for chunk, line in enumerate(lines if cut else [], 1):
                yield piece.conv, part, chunk, *[0] * len(counts), *[None] * len(ends), "", line, None

    found = _by_task(ordered, repaired, PIECES)
    if conversations is not None:
        found = found.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    together = found.repartition("conv_id").sortWithinPartitions("conv_id", "part", "chunk")
    return _by_task(together, _report, REPORT)
