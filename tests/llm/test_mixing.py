"""The mix against targets found by repeated sharing, and each source's share of it."""

from collections import defaultdict

import pytest

from cartwheel.llm.mixing import fair_mix, mix_documents
from tests.conftest import data_dir

SCHEMA = "doc_id long, source string, text string, target string"


def shared_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Shares out by weight; what capped sources leave is shared again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, capped = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        left = budget - sum(capped.values())
        target = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        above = [s for s in open_ if target[s] >= most * sizes[s]]
        if not above:
            return target | capped
        capped |= {s: most * sizes[s] for s in above}


def check(rows):
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    want = shared_targets(sizes)
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 1
    assert all(r.source_size == sizes[r.source] for r in rows)


def test_mix_of_the_stored_documents(spark):
    rows = mix_documents(spark, data_dir("sf0.001")).select("*").collect()
    check(rows)
    assert rows == mix_documents(spark, data_dir("sf0.001")).collect()
    times = [r.finish for r in rows if r.finish is not None]
    assert times == sorted(times)


def test_odd_rows(spark):
    rows = [(1, "a", "x y z", "clash"), (1, "a", "x y z", None), (2, None, None, None), (3, None, "", None),
            (None, "b", "w " * 5000, None), (4, "c", "one", None), (5, "é", "two\tthree\nfour", None)]
    got = fair_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    check(got)


def test_no_rows(spark):
    assert fair_mix(spark.createDataFrame([], SCHEMA)).collect() == []
