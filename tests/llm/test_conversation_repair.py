"""Repairs against a search through all edit strings, and reports against a plain version."""

import hashlib
import random
from heapq import heappop, heappush

from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm.conversation_repair import Turn, edits, repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least (cost, letters) by trying every edit, cheapest first."""
    waiting, seen = [(0, "", 0, "")], set()
    while waiting:
        cost, letters, i, role = heappop(waiting)
        if i == len(turns) and role in ("", "a"):
            return cost, letters
        if (i, role) in seen:
            continue
        seen.add((i, role))
        new = "a" if role == "u" else "u"
        heappush(waiting, (cost + 3, letters + "I", i, new))
        if i < len(turns):
            initial, must_go, cut_off = turns[i]
            heappush(waiting, (cost + 4, letters + "D", i + 1, role))
            if not must_go:
                heappush(waiting, (cost + 3 + 3 * cut_off, letters + "R", i + 1, new))
                if initial and initial in NEXT[role]:
                    heappush(waiting, (cost + 3 * cut_off, letters + "K", i + 1, initial))


turns = st.lists(st.tuples(st.sampled_from(["s", "u", "a", "t", ""]), st.booleans(), st.booleans()), max_size=14)


@given(turns)
def test_edits_are_the_least_of_the_cheapest(found):
    letters, _ = edits([Turn(initial, go, cut and not go) for initial, go, cut in found])
    assert "".join(letters) == cheapest([(initial, go, cut and not go) for initial, go, cut in found])[1]


def expected(rows):
    """The report of one conversation, turn by turn."""
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    seen, found, counts = set(), [], [0, 0, 0]
    for _, _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
        if fault is not None:
            counts[fault] += 1
        seen.add((role, text))
        found.append((role[:1], fault in (0, 1), fault == 2))
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(found, found[1:]))
    cost, audit = cheapest(found)
    lines, left, last = [], iter(rows), ""
    for letter in audit:
        _, _, role, text = ("", "", "", "") if letter == "I" else next(left)
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            lines.append(f"{role}:{text}")
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_conversations(draw, sizes):
    # made-up chat turns
    words = ["Yes.", "No", "Why?", "", " \n", None, "Well", "Fine!", "So. ", "Hm"]
    for conv, size in enumerate(sizes):
        for turn in range(size):
            number = draw.choice([turn, turn, turn, turn // 2, None])
            text = draw.choice(words) if draw.random() < 0.5 else f"Turn {draw.randrange(size * 2)}{draw.choice(['.', ''])}"
            row = conv, number, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), text
            yield from [row] * draw.choice([1, 1, 1, 2, 5])


def test_reports_equal_a_plain_version(spark):
    # One conversation holds most rows and lies in several partitions.
    rows = list(made_conversations(random.Random(3), [3, 2500, 1, 8, 5, 900, *[4] * 60]))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "'x' AS digest")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = table.select("conv_id").union(spark.createDataFrame([(-1,), (-1,)], "conv_id long"))
        got = {row[0]: tuple(row[1:]) for row in repair(table.repartition(4), ids).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    by_conv = {-1: []}
    for conv, *row in rows:
        by_conv.setdefault(conv, []).append(row)
    assert got == {conv: expected(found) for conv, found in by_conv.items()}


def test_odd_tables(spark):
    schema = "conv_id string, turn int, role string, text string"
    assert repair(spark.createDataFrame([], schema)).collect() == []
    # made-up chat turns
    rows = [(None, None, None, None), ("a", 3, "user", "Long. " * 200_000), ("a", 3, "user", "Long. " * 200_000)]
    got = {row["conv_id"]: row for row in repair(spark.createDataFrame(rows, schema)).collect()}
    assert (got[None]["blank"], got[None]["audit"], got[None]["gaps"]) == (1, "D", 0)
    assert (got["a"]["duplicate"], got["a"]["audit"], got["a"]["cost"]) == (1, "KDI", 7)
