"""Recall of the graph search against all inner products, and odd vectors."""

import numpy as np

from cartwheel.llm.nearest import nearest_neighbours, similar_embeddings
from tests.conftest import data_dir


def test_recall(spark):
    folder = data_dir("sf0.01")
    rows = spark.read.parquet(folder + "/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {(r.query_id, r["rank"]): r for r in similar_embeddings(spark, folder).collect()}
    hits = total = 0
    for k in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[k]
        best = sorted((i for i in range(len(ids)) if i != k), key=lambda i: (-scores[i], ids[i]))[:20]
        own = [found[ids[k], rank + 1] for rank in range(20)]
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        hits += len({r.vec_id for r in own} & set(ids[best].tolist()))
        total += 20
    assert hits >= 0.95 * total


def test_odd_vectors(spark):
    rows = [(i, [1.0, 0.0], 0) for i in range(30)] + [(50, [3.0, 4.0], 0), (51, None, 0), (52, [0.0, 0.0], 0), (53, [1.0, None], 0), (54, [float("nan"), 1.0], 0), (None, [1.0, 1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    found = nearest_neighbours(vectors, vectors.filter("vec_id in (0, 50, 51, 52)"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 50, 3.0), *[(0, i, 1.0) for i in range(1, 5)], *[(50, i, 3.0) for i in range(5)]]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []
