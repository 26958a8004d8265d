"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import numpy as np
import pyarrow as pa

from cartwheel.llm.graphs import components
from cartwheel.llm.near_duplicates import PIVOTS, _open_pairs, _pivots, near_duplicates, shingle_sets, sketches, word_pair_duplicates
from tests.conftest import data_dir


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1 if words else 0))}


def groups(nodes, links):
    root = {n: n for n in nodes}
    for a, b in links:
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    out = {}
    for n in sorted(nodes):
        out[n] = n if root[n] == n else out[root[n]]
    return out


def plain(texts, size):
    sets = {k: shingles(t, size) for k, t in texts.items()}
    ids = [k for k in sets if sets[k]]
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    own = groups(sets, links)
    return sorted((k, len(sets[k]), own[k], own[k] == k) for k in sets)


def test_stored_documents(spark):
    folder = data_dir("sf0.01")
    texts = dict(map(tuple, spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()))
    want = plain(texts, 2)
    assert sum(not kept for *_, kept in want) > 10
    assert sorted(map(tuple, word_pair_duplicates(spark, folder).collect())) == want


def test_chains_copies_and_odd_rows(spark):
    rnd, words = random.Random(3), [f"w{i}" for i in range(300)]
    texts, text = {}, list(words[:60])
    for i in range(40):  # each text is near the one before it, the ends of the chain aren't near each other
        texts[i] = " ".join(text)
        text[rnd.randrange(60)] = words[60 + i]
    texts |= {100: None, 101: "", 102: " \n ", 103: "One", 104: "one", 105: "one two", 106: "b " * 100_000, 107: "b " * 50}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, node int")
    assert sorted(map(tuple, near_duplicates(docs, 1).collect())) == plain(texts, 1)
    again = near_duplicates(docs.union(docs), 1).collect()
    assert sorted(map(tuple, again)) == sorted(plain(texts, 1) * 2)
    assert near_duplicates(docs.limit(0)).collect() == []


def test_links_hidden_among_many_similar_texts(spark):
    rnd, texts = random.Random(9), {}
    for i in range(300):  # made-up texts with 0.75 of their words in common; every tenth is near the one before it
        own = {at: f"own{i}x{at}" for at in rnd.sample(range(100), 14)}
        texts[i] = [own.get(at, f"w{at}") for at in range(100)]
        if i % 10 == 9:
            texts[i] = [*texts[i - 1][:95], *(f"end{i}x{at}" for at in range(5))]
    texts = {k: " ".join(t) for k, t in texts.items()}
    want = plain(texts, 1)
    assert sum(not kept for *_, kept in want) == 30
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs, 1).collect())) == want


def test_lone_links_in_a_large_group_of_similar_texts(spark, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.near_duplicates.PIVOTS", 1)
    same, texts = [f"w{at}" for at in range(70)], []
    for i in range(1500):  # made-up texts with 0.78 of their words in common; the last five are nearer to the first five
        mate = [f"pair{i % 1495}x{at}" for at in range(2)]
        texts.append(" ".join([*same, *mate, *(f"own{i}x{at}" for at in range(8))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.component_id, r.doc_id) for r in near_duplicates(docs, 1).collect() if not r.kept}
    assert found == {(i, 1495 + i) for i in range(5)}


def test_texts_with_many_common_keys_meet_few_pivots(spark):
    members = spark.createDataFrame([(key, node, node) for key in range(40) for node in range(60)], "key long, node long, group long")
    assert 0 < _open_pairs(members, _pivots(members, 1)).count() <= PIVOTS * 60


def test_sketches_never_differ_in_more_bits_than_the_sets():
    rnd = random.Random(11)
    texts = [None, "", *(" ".join(f"w{rnd.randrange(400)}" for _ in range(rnd.choice([1, 30, 300, 5000]))) for _ in range(40))]
    shingles, bounds = shingle_sets(pa.array(texts), 1)
    sets = [set(shingles[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
    found = sketches(shingles, bounds)
    for x, one in zip(sets, found):
        for y, other in zip(sets, found):
            assert np.bitwise_count(one ^ other).sum() <= len(x ^ y)


def test_components_of_random_links(spark):
    rnd = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(rnd.randrange(90), rnd.randrange(90)) for _ in range(50)] + [(200, x) for x in range(201, 260)]
    want = {n: c for n, c in groups({x for e in links for x in e}, links).items() if (n, n) not in links or any(n in e and e != (n, n) for e in links)}
    assert {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == want
