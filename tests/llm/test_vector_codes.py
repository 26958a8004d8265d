"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm.vector_codes import ENTRIES, PARTS, compress, compress_embeddings, nearest
from tests.conftest import data_dir


def expected(rows):
    kept = [(k, [math.floor(256 * x) for x in v], label) for k, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[:2])
    width = len(kept[0][1]) // PARTS
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:ENTRIES]] for p in range(PARTS)]

    def assign(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(part(v, p), e)), i) for i, e in enumerate(books[p]))

    for _ in range(2):
        for p in range(PARTS):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[assign(p, v)[1]].append(part(v, p))
            for i, found in members.items():
                books[p][i] = [sum(c) // len(found) for c in zip(*found)]
    out, errors = [], defaultdict(int)
    for key, v, label in kept:
        best = [assign(p, v) for p in range(PARTS)]
        out.append((key, "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best), label))
        errors[label] += out[-1][2]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((k, c, e, errors[label], digest) for k, c, e, label in out)


@given(st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=60), st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=9))
def test_the_trie_finds_the_nearest_entry(parts, entries):
    _, leaf, counts, entry, distance = nearest(np.array(parts), np.array(entries))
    assert counts.sum() == len(parts)
    for i, part in enumerate(parts):
        best = min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(entries))
        assert (distance[leaf[i]], entry[leaf[i]]) == best


def test_stored_embeddings(spark):
    rows = spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert sorted(map(tuple, compress_embeddings(spark, data_dir("sf0.001")).collect())) == expected(map(tuple, rows))


def test_odd_rows(spark):
    draw = random.Random(5)
    vector = lambda: [draw.choice([-0.51, 0.0, 0.004, 0.25, 1.0]) for _ in range(32)]
    same = vector()
    rows = [(i, same if i % 3 else vector(), i % 2 or None) for i in range(150)] + [(7, same, 1), (7, same, 1)]
    odd = [(200, None, 1), (201, [None] * 32, 1), (202, [float("nan")] * 32, 1), (203, [float("inf")] + [0.0] * 31, 2)]
    more = [(204, [], 1), (205, [1.0], 1), (206, [1.0] * 64, 1)]
    schema = "vec_id long, embedding array<float>, label int"
    as_floats = [(k, v and [float(np.float32(x)) for x in v], label) for k, v, label in rows]
    table = spark.createDataFrame(rows + odd + more, schema).selectExpr("*", "'x' AS code", "1 AS part", "2 AS _parts")
    codes, books = compress(table.repartition(5))
    assert books.shape == (PARTS, ENTRIES, 2)
    assert sorted(map(tuple, codes.collect())) == expected(as_floats)
    assert compress(table.limit(0))[0].collect() == []
