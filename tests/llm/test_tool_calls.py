"""Linked tool calls, with made-up calls that are wrong in every way."""

import random

from cartwheel.llm.tool_calls import call_depths, link_tool_calls

CALLS = [
    (1, 0, "a", None, "add", '{"y": 2, "x": {"b": 1, "a": [true, null]}}'),
    (1, 1, "b", "a", "add", '{"x":{}, "y":"2", "z":1}'),
    (1, 2, "c", "b", "add", "{}"),
    (1, 3, "d", "gone", "none", "{}"),
    (2, 0, "a", "b", "add", "[1]"),
    (2, 1, "b", "a", None, None),
    (None, None, None, None, None, "not json"),
] + [(3, i, f"n{i}", f"n{i - 1}", "add", '{"x":{}}') for i in range(40)]


def test_links_order_and_problems(spark):
    calls = spark.createDataFrame(CALLS, "conv_id long, turn int, call_id string, needs string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "é\n"), (1, "a", "éz"), (1, "b", None), (9, "a", "x")], "conv_id long, call_id string, content string")
    fields = spark.createDataFrame([("add", "x", "object", True), ("add", "y", "integer", False)], "tool string, field string, type string, required boolean")
    rows = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, fields).collect()}
    assert len(rows) == len(CALLS)
    assert rows[1, "a"].line == '{"arguments":{"x":{"a":[true,null],"b":1},"y":2},"id":"a","result":"é\\n","tool":"add"}'
    assert rows[1, "a"].problems == [] and rows[1, "b"].problems == ["type:y", "unknown:z"]
    assert rows[1, "c"].problems == ["missing:x", "result"] and rows[1, "d"].problems == ["tool", "result"]
    assert rows[2, "a"].problems == ["arguments", "cycle", "result"]
    assert [rows[1, c].depth for c in "abcd"] == [0, 1, 2, 0]
    assert [rows[3, f"n{i}"].depth for i in range(40)] == list(range(40))
    assert link_tool_calls(calls.limit(0), results, fields).collect() == []


def longest_ways(needs):
    """Depth of every call by plain search; None in a cycle or behind one."""
    def depth(call, behind):
        if call in behind:
            return None
        below = [depth(n, behind | {call}) for n in needs[call] if n in needs]
        return None if None in below else max((d + 1 for d in below), default=0)

    return {call: depth(call, frozenset()) for call in needs}


def test_depths_of_calls_with_several_needs(spark):
    # made-up calls: random graphs, some with cycles, and a chain with side branches
    rnd, graphs = random.Random(5), {}
    for conv in range(40):
        size, back = rnd.randrange(1, 12), conv % 4 == 0
        names = lambda i: [f"c{rnd.randrange(size if back else max(i, 1))}" for _ in range(rnd.randrange(4))] if i or back else []
        graphs[conv] = {f"c{i}": names(i) for i in range(size)}
    graphs[40] = {f"c{i}": [f"c{i - 1}", f"c{i - 3}", "gone"] if i % 5 == 0 else [f"c{i - 1}"] for i in range(200)}
    rows = [(conv, call, needs or None) for conv, graph in graphs.items() for call, needs in graph.items()]
    calls = spark.createDataFrame(rows + rows[:5], "conv_id long, call_id string, needs array<string>")
    got = {(r.conv_id, r.call_id): r.depth for r in call_depths(calls).collect()}
    want = {(conv, call): depth for conv in range(40) for call, depth in longest_ways(graphs[conv]).items()}
    want |= {(40, f"c{i}"): i for i in range(200)}
    assert got == want
    assert None in want.values()
