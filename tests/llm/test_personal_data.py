"""Certain spans against the plain patterns of Python's re module. All data here is made up."""

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.llm.personal_data import KINDS, find_personal_data, personal_data, reliabilities
from tests.conftest import data_dir

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, span):
    digits = [int(c) for c in span if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in span.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    return [f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(PLAIN[k], text or "") if passes(k, m[0])]


def sure(row):
    return [f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in row.spans if s.sure]


def test_stored_documents(spark):
    folder = data_dir("sf0.01")
    texts = dict(map(tuple, spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()))
    total = 0
    for r in personal_data(spark, folder).collect():
        want = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(",")) | {""}
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)
        total += len(want)
    assert total > 10


PARTS = ["a@b.c", "a@b", "@", "_d@e.f", ".", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-9999", "+", " ", "-", "7", "é", "😀", "00", "("]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=9).map("".join), min_size=80, max_size=120))
def test_random_joins_of_parts(spark, texts):
    rows = find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    for r in rows:
        assert sure(r) == plain(r.text), r.text


def test_odd_rows(spark):
    # the plain patterns take quadratic time on the long texts, so their spans are written out
    texts = {
        None: [],
        "": [],
        "1" * 100_000: [],
        "a" * 100_000: [],
        "1." * 50_000: [f"ip:{i}:{i + 7}" for i in range(0, 100_000, 8)],
        "- " * 50_000 + "a@b.c": ["email:100000:100005"],
        "phone 555-010-9999 now": [],
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert sure(r) == texts[r.text]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_local_phone_numbers(spark):
    texts = ["Call (555) 123-4567 now", "Call 555.123.4567 now", "My phone 555-0142 rings", "Call +1 (555) 123-4567 now", "It took 12.5 of 300 days"]
    rows = find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    found = {r.doc_id: [(r.text[s.start : s.end], s.sure) for s in r.spans] for r in rows}
    assert found == {0: [("(555) 123-4567", False)], 1: [("555.123.4567", False)], 2: [("555-0142", False)], 3: [("+1 (555) 123-4567", True)], 4: []}


def test_a_labeler_that_disagrees_counts_less():
    chance = reliabilities([((1, 1, 0), 50), ((1, 1, 1), 50), ((0, 0, 1), 50), ((0, 0, 0), 50)])
    assert chance[1, 1, 0] > 0.9 and chance[0, 0, 1] < 0.1
