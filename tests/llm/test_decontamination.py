"""Benchmark passages against a plain search for every window in every text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.llm.decontamination import Windows, benchmark_leaks, find_passages, n_hit, remove_passages
from cartwheel.llm.arrow_text import ALPHANUMERIC, Words
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(text, items, size=10):
    words, hit, met = split(text), set(), set()
    places = {n: {} for n in range(1, size + 1)}
    for n, own in places.items():
        for j in range(len(words) - n + 1):
            own.setdefault(tuple(words[j : j + n]), []).append(j)
    for item, passage in items:
        own = split(passage)
        length = min(size, len(own))
        for i in range(len(own) - length + 1 if own else 0):
            for j in places[length].get(tuple(own[i : i + length]), ()):
                hit.update(range(j, j + length))
                met.add(item)
    return len(words), len(hit), sorted(met - {None})


def test_stored_documents(spark):
    folder = data_dir("sf0.001")
    docs = dict(map(tuple, spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()))
    items = [tuple(map(str, r)) for r in spark.read.parquet(folder + "/benchmark.parquet").select("item_id", "text").collect()]
    rows = benchmark_leaks(spark, folder).collect()
    assert len(rows) == len(docs) and any(r.contaminated for r in rows)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == plain(docs[r.doc_id], items)


TEXT = st.lists(st.sampled_from(["a", "B", "b", "é", "1", "-", ". ", "a a"]), max_size=12).map(" ".join)


@settings(suppress_health_check=[HealthCheck.function_scoped_fixture], deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=4), st.lists(TEXT, max_size=4))
def test_windows_of_few_letters(texts, passages):
    import pyarrow as pa

    items = [(str(i), p) for i, p in enumerate(passages)]
    words, found = Words(pa.array(texts), ALPHANUMERIC), [(set(), set()) for _ in texts]
    for word, length, names in Windows(items, 3).find(words):
        row = words.text_of[word]
        found[row][0].update(range(word, word + length))
        found[row][1].update(names)
    for text, count, (hit, met) in zip(texts, words.counts, found):
        assert (count, len(hit), sorted(met)) == plain(text, items, 3)


def test_odd_rows_in_blocks(spark):
    passage = "One two, three four five six seven eight nine ten eleven"
    items = [("x", passage), ("x", passage), ("y", "Short item"), (None, "nameless"), ("z", None), ("w", "..."), ("", "empty name")]
    texts = [None, "", "nothing here", f"Before it. {passage}! After it", "a SHORT-item and nameless", "word " * 200_000 + passage, "empty name"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    for size in (8 << 20, 20):
        rows = find_passages(docs, bench, block_bytes=size).withColumn("n_hit", n_hit()).collect()
        assert len(rows) == 2 * len(texts)
        for r in rows:
            if r.doc_id == 5:
                assert (r.n_words, r.n_hit, r["items"]) == (200_011, 11, ["x"])
            else:
                assert (r.n_words, r.n_hit, r["items"]) == plain(r.text, [i for i in items if i[1]])
    left = {r.doc_id: r.text for r in remove_passages(find_passages(docs, bench), 0.9).collect()}
    assert left[0] is None and left[3] == "Before it.  ! After it" and 6 not in left
    assert find_passages(docs.limit(0), bench).count() == 0
    assert find_passages(docs, bench.limit(0)).filter(n_hit() > 0).count() == 0
