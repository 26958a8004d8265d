"""The recurrent network: exact gradients, held-out accuracy and odd rows."""

import numpy as np

from cartwheel.llm.language_id import Network, identify, identify_documents, train_network
from tests.conftest import data_dir


def test_gradients_equal_differences():
    network, rng = Network(["a", "b"], 3), np.random.default_rng(0)
    for part in (network.forward, network.backward):
        part.weights = [w.astype(np.float64) for w in part.weights]
    data, slopes = rng.integers(97, 100, (5, 4)), rng.normal(size=(5, 4, 3))
    kept = []
    network.forward.run(data, kept)
    found = network.forward.gradients(kept, slopes)
    for k, place in ((0, (98, 1)), (0, (97, 7)), (1, (1, 4)), (1, (2, 0)), (1, (0, 7))):
        values = []
        for step in (1e-3, -1e-3):
            network.forward.weights[k][place] += step
            values.append((network.forward.run(data) * slopes).sum())
            network.forward.weights[k][place] -= step
        assert abs((values[0] - values[1]) / 2e-3 - found[k][place]) < 1e-3


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    rows = [r for r in identify_documents(spark, folder).collect() if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == langs[r.doc_id] for r in rows) > 0.95 * len(rows) > 100


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(Network, "train", lambda self, data, labels: seen.extend(self.labels[k] for k in labels))
    # made-up texts: one of them is copied very often
    rows = [("the same text", "x")] * 3000 + [(f"text {i}", "x") for i in range(50)] + [(f"texte {i}", "y") for i in range(15)]
    train_network(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert (seen.count("x"), seen.count("y")) == (20, 15)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 + 3", "x"), (4, "abc " * 100_000, "x"), (4, "abc", None)], "doc_id long, text string, score string")
    labelled = spark.createDataFrame([("abc", "x"), (None, "y"), ("abc", None)], "text string, lang string")
    rows = sorted(identify(docs, train_network(labelled)).collect(), key=lambda r: (r.doc_id, r.text or ""))
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "x", "x"]
    assert {r.lang_pred for r in identify(docs, train_network(labelled.limit(0))).collect()} == {"und"}
