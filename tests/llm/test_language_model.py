"""Context-tree weighting against its recursive definition, and scores of whole documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm import language_model
from cartwheel.llm.language_model import ContextTree, grams, log_gamma, score_documents, score_texts, train_tree
from tests.conftest import data_dir


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 7, 1e3, 1e7])
    assert log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-9, abs=1e-9)


def weighted(history, context, depth, most):
    """log probability of ``history``, pairs of (context, bit), at the node ``context``."""
    own = [b for c, b in history if c[:depth] == context]
    ones, zeros = sum(own), len(own) - sum(own)
    single = math.lgamma(ones + 0.5) + math.lgamma(zeros + 0.5) - math.log(math.pi) - math.lgamma(len(own) + 1)
    if depth == most or not own:
        return single
    deeper = sum(weighted(history, context + (c,), depth + 1, most) for c in {c[depth] for c, _ in history if c[:depth] == context})
    return np.logaddexp(single, deeper) - math.log(2)


def test_first_bit_equals_the_definition():
    depth = 2
    keys, _ = grams(pa.array(["abéab", "baéé", None]), depth)
    own, n = np.unique(keys, return_counts=True)
    tree = ContextTree(own, n.astype(float), depth)
    split = lambda k: (tuple(int(k) >> s & 255 for s in (16, 8)), int(k) >> 7 & 1)
    history = [split(k) for k in keys]
    names, ones = tree.nodes[0][depth]
    for name, chance in zip(names, ones):
        context = (int(name) >> 8 & 255, int(name) & 255)
        more = weighted([*history, (context, 1)], (), 0, depth) - weighted(history, (), 0, depth)
        assert math.exp(more) == pytest.approx(chance, abs=1e-5)


def test_probabilities_sum_to_one():
    keys, _ = grams(pa.array(["banana bandana", "ananas"]), 3)
    own, n = np.unique(keys, return_counts=True)
    tree = ContextTree(own, n.astype(float), 3)
    for context in (int(own[0]) >> 8, int(own[7]) >> 8, 0x010203, ord("a") << 16 | 0x0101):
        every = np.array([context << 8 | b for b in range(256)], np.uint64)
        assert (10 ** tree.log10(every)).sum() == pytest.approx(1, abs=1e-4)


def test_stored_documents(spark):
    folder = data_dir("sf0.01")
    texts = dict(map(tuple, spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()))
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in texts}
    words = {d: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for d, t in texts.items()}
    seen = Counter(w for d in texts if not held[d] for w in words[d])
    total = sum(seen.values())
    rows = score_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
    bits = -sum(r.score for r in rows if r.held_out) * math.log2(10) / sum(r.n_bytes + 1 for r in rows if r.held_out)
    assert bits < 2.6


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (2, "ab" * 200_000, "x"), (None, "Ab", None)], "doc_id long, text string, score string")
    rows = score_texts(docs, train_tree(docs)).collect()
    assert len(rows) == 4 and all(r.score < 0 for r in rows)
    assert rows[0].score == rows[1].score
    empty = train_tree(docs.limit(0))
    assert score_texts(docs.filter("doc_id = 1"), empty).first().score == pytest.approx(8 * math.log10(0.5))


def test_parts_and_blocks_do_not_change_scores(spark, monkeypatch):
    texts = ["banana bandana", "", None, "ananas und Bananen", "the cat sat on the mat", "zzz é"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    keys, bounds = grams(pa.array(texts), 5)
    own, n = np.unique(keys, return_counts=True)
    want = np.add.reduceat(ContextTree(own, n.astype(float), 5).log10(keys), bounds[:-1])
    monkeypatch.setattr(language_model, "PART_GRAMS", 20)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 50)
    monkeypatch.setattr(language_model, "MOST_WAITING", 10)
    tree = train_tree(docs)
    assert tree.depth == 5 and tree.parts > 3
    got = {r.doc_id: r.score for r in score_texts(docs, tree).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(list(want))


def test_scores_stay_finite_after_very_many_equal_bits():
    keys, _ = grams(pa.array(["\x7f\x7f"]), 2)
    own, n = np.unique(keys, return_counts=True)
    tree = ContextTree(own, n * 1e9, 2)
    assert np.isfinite(tree.log10(own & ~np.uint64(1))).all()
