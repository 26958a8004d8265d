"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search.

The graph starts from blocks of vectors that lie side by side along random directions. Then
every vector's neighbours are joined with each other: neighbours of neighbours are likely
neighbours, and the best ones found replace worse ones. A search starts at the closest of some
sampled vectors and keeps following the neighbours of the best vectors found until all of them
have been followed. Vectors get one more component that makes them equally long, so that the
largest inner product belongs to the nearest vector.

Equal vectors are one node of the graph, so a vector that occurs very often makes no hub.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.stages import stored
from cartwheel.sources.tables import read_table

NEIGHBOURS = 32
ROUNDS = 4
BEAM = 160
BLOCK = 400
DIRECTIONS = 3
STARTS = 512
PAIRS = "node long, other long, near float"


def _matrix(column: pa.Array) -> np.ndarray:
    """Binary values of equal length as rows of 32-bit floats."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _top(near: np.ndarray, most: int) -> np.ndarray:
    """Places of the largest values of each row."""
    most = min(most, near.shape[1])
    return np.argpartition(-near, most - 1, axis=1)[:, :most]


def _pairs(nodes: np.ndarray, others: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array(others, pa.int64()), pa.array(near, pa.float32())], names=["node", "other", "near"]
    )


def distinct_vectors(vectors: DataFrame, id_column: str, ids_kept: int) -> DataFrame:
    """``node`` (smallest id), ``ids`` (the ``ids_kept`` smallest) and ``vector`` of each vector.

    Leaves out vectors that are null, zero, or hold null or non-finite components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col(id_column).cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    order = Window.partitionBy("embedding").orderBy("id")
    few = valid.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= ids_kept)
    return few.groupBy("embedding").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))


def _equally_long(nodes: DataFrame, length: float) -> DataFrame:
    """``node`` and ``vector``: the embedding over ``length``, filled up to length 1."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for values in batch.column("embedding").to_pylist():
                own = np.array(values) / length
                rows.append(np.append(own, max(0.0, 1 - own @ own) ** 0.5).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(rows, pa.binary())], names=["node", "vector"])

    return nodes.select("node", "embedding").mapInArrow(fill, "node long, vector binary")


def _first_neighbours(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    """The nearest within blocks of vectors that are close along one random direction."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("vector")) if len(batch) else np.zeros((0, 1), np.float32)
            along = own @ np.random.default_rng(seed).normal(size=own.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(along, pa.float64())], names=["node", "vector", "along"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                own, nodes = _matrix(part.column("vector")), part.column("node").to_numpy()
                near = own @ own.T
                np.fill_diagonal(near, -9)
                if len(nodes) > 1:
                    best = _top(near, min(size, len(nodes) - 1))
                    yield _pairs(np.repeat(nodes, best.shape[1]), nodes[best].ravel(), np.take_along_axis(near, best, 1).ravel())

    sorted_ = vectors.mapInArrow(project, "node long, vector binary, along double").repartitionByRange("along").sortWithinPartitions("along")
    return sorted_.select("node", "vector").mapInArrow(blocks, PAIRS)


def _nearest(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest others of each node, each once."""
    order = Window.partitionBy("node").orderBy(F.desc("near"), "other")
    ranked = pairs.groupBy("node", "other").agg(F.max("near").alias("near")).withColumn("place", F.row_number().over(order))
    return ranked.filter(F.col("place") <= most).drop("place")


def _gathered(neighbours: DataFrame, vectors: DataFrame, most: int) -> DataFrame:
    """Each node with the ids and vectors of its neighbours and of those that have it as one.

    Of the latter the ``most`` nearest are taken, so a row holds at most twice ``most``.
    """
    back = _nearest(neighbours.select(F.col("other").alias("node"), F.col("node").alias("other"), "near"), most)
    both = neighbours.select("node", "other").union(back.select("node", "other")).distinct()
    with_vectors = both.join(vectors.toDF("other", "vector"), "other")
    return with_vectors.groupBy("node").agg(F.collect_list(F.struct("other", "vector")).alias("around"))


def _around(row: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    values = row.values
    return values.field("other").to_numpy(), _matrix(values.field("vector"))


def neighbour_graph(vectors: DataFrame, size: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """NN-descent over ``node`` and ``vector``: the nodes with what lies around them."""

    def join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("around"):
                nodes, own = _around(row)
                if len(nodes) > 1:
                    near = own @ own.T
                    np.fill_diagonal(near, -9)
                    best = _top(near, min(6, len(nodes) - 1))
                    yield _pairs(np.repeat(nodes, best.shape[1]), nodes[best].ravel(), np.take_along_axis(near, best, 1).ravel())

    first = _first_neighbours(vectors, size // 2, 0)
    for seed in range(1, DIRECTIONS):
        first = first.union(_first_neighbours(vectors, size // 2, seed))
    neighbours = stored(_nearest(first, size), "neighbours")
    for _ in range(rounds):
        found = _gathered(neighbours, vectors, size).select("around").mapInArrow(join_neighbours, PAIRS)
        neighbours = stored(_nearest(neighbours.union(found), size), "neighbours")
    return stored(_gathered(neighbours, vectors, size), "graph")


def greedy_search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, beam: int = BEAM, starts: int = STARTS) -> DataFrame:
    """``query`` and ``node``: the best ``beam`` nodes found for each of ``queries`` (``query``, ``vector``)."""
    sample = vectors.orderBy(F.xxhash64("node")).limit(starts).toArrow()
    if not len(sample):
        return queries.select("query", F.col("query").alias("node")).limit(0)
    at = (sample["node"].to_numpy(), _matrix(sample["vector"].combine_chunks()))
    row = "query long, node long, near float, done boolean"

    def result(query: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(nodes), pa.array(near, pa.float32()), pa.array(np.zeros(len(query), bool))], names=["query", "node", "near", "done"]
        )

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = _matrix(batch.column("vector")) @ at[1].T
                best = _top(near, 12)
                yield result(np.repeat(batch.column("query").to_numpy(), best.shape[1]), at[0][best].ravel(), np.take_along_axis(near, best, 1).ravel())

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, vector, worst, around in zip(batch.column("query").to_pylist(), batch.column("vector").to_pylist(), batch.column("worst").to_pylist(), batch.column("around")):
                nodes, own = _around(around)
                near = own @ np.frombuffer(vector, np.float32)
                better = near > worst
                yield result(np.full(int(better.sum()), query, np.int64), nodes[better], near[better])

    best = Window.partitionBy("query").orderBy(F.desc("near"), "node")
    found = stored(queries.select("query", "vector").mapInArrow(start, row), "beam")
    while True:
        open_ = found.filter("NOT done")
        if open_.isEmpty():
            return found.select("query", "node")
        # nodes worse than the last of a full beam can't enter it
        worst = found.groupBy("query").agg(F.when(F.count("*") >= beam, F.min("near")).otherwise(-9.0).alias("worst"))
        asked = open_.select("query", "node").join(worst, "query").join(queries, "query").join(graph, "node")
        new = asked.select("query", "vector", "worst", "around").mapInArrow(follow, row)
        both = found.withColumn("done", F.lit(True)).union(new).groupBy("query", "node").agg(F.max("near").alias("near"), F.max("done").alias("done"))
        found = stored(both.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= beam).drop("place"), "beam")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the nearest found for every query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``, all of one length. The
    nearness is the inner product in double precision; ties go to the smaller id; a vector with
    the query's own id isn't its neighbour. Vectors that are null, zero, or hold null or
    non-finite components take no part, as queries neither. Other columns are ignored.
    """
    nodes = stored(distinct_vectors(vectors, "vec_id", most + 1), "nodes")
    asked = stored(distinct_vectors(queries, "vec_id", 1).select(F.col("node").alias("query"), "embedding"), "queries")
    length = nodes.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    equal = stored(_equally_long(nodes, (length or 1.0) ** 0.5), "vectors")
    ends = _equally_long(asked.select(F.col("query").alias("node"), "embedding"), 1.0)

    def without_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [v[:-4] + bytes(4) for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(own, pa.binary())], names=["query", "vector"])

    searched = stored(ends.mapInArrow(without_last, "query long, vector binary"), "searched")
    found = greedy_search(searched, neighbour_graph(equal), equal)
    product = F.aggregate(F.zip_with("own", "embedding", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    scored = (
        found.join(asked.withColumnRenamed("embedding", "own"), "query")
        .join(nodes, "node")
        .select("query", "ids", product.alias("score"))
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= most + 1)
    )
    # queries with equal vectors share one search
    each = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")).distinct()
    mine = Window.partitionBy("query_id").orderBy("place")
    return (
        each.join(asked, "embedding")
        .join(scored, "query")
        .filter("query_id != vec_id")
        .withColumn("rank", F.row_number().over(mine))
        .filter(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
