"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Parts are compared as integers, so results don't depend on the order of any sum. The distinct parts
at one position, in lexicographic order, are the leaves of a trie with one dimension a level. The
trie is walked depth first, in runs of leaves. A node keeps the squared distance of its prefix to
every entry, so parts with a common prefix share the sums over it; a leaf takes the nearest entry.
Training only moves the sums of each task's parts, never the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.stages import stored
from cartwheel.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Leaves of a trie whose distances are held at a time.
RUN = 4096
#: Larger scaled components count as this much, so that squared distances fit 64 bits.
LARGEST = 1 << 28
#: Copies of each label's sum, which the rows of a frequent label are spread over.
SALTS = 16


def leaf_distances(leaves: np.ndarray, entries: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances of sorted distinct parts to all entries, run by run in the trie's order."""
    for start in range(0, len(leaves), RUN):
        run = leaves[start : start + RUN]
        # A leaf opens a new node at every level from the first value that differs from its neighbour's.
        opens = np.logical_or.accumulate(run[1:] != run[:-1], axis=1)
        sums, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(run), np.int64)
        for level in range(run.shape[1]):
            first = np.concatenate([[0], np.flatnonzero(opens[:, level]) + 1])
            step = run[first, level, None] - entries[None, :, level]
            sums = sums[node[first]] + step * step
            node = np.zeros(len(run), np.int64)
            node[first[1:]] = 1
            node = np.cumsum(node)
        yield slice(start, start + len(run)), sums


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct parts, which of them each part is, their numbers, their entries and distances."""
    leaves, leaf, counts = np.unique(parts, axis=0, return_inverse=True, return_counts=True)
    entry, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for where, sums in leaf_distances(leaves, entries):
        entry[where] = sums.argmin(axis=1)
        distance[where] = sums.min(axis=1)
    return leaves, leaf.reshape(-1), counts, entry, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, by part: rows x parts x components."""
    values = batch.column("_parts").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, PARTS, -1)


def _scaled(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows with whole, finite vectors, and ``_parts``: the scaled integer components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))))
    return vectors.filter(F.col(vector).isNotNull() & usable).withColumn("_parts", whole)


def _sums(scaled: DataFrame, books: np.ndarray) -> list:
    """For each part position and entry in use: number and sum of the parts nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(books.shape[:2], np.int64)
        total = np.zeros(books.shape, np.int64)
        for batch in batches:
            rows = _matrix(batch)
            for part in range(PARTS):
                leaves, _, counts, entry, _ = nearest(rows[:, part], books[part])
                np.add.at(count[part], entry, counts)
                np.add.at(total[part], entry, leaves * counts[:, None])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry]]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"]
        )

    partial = scaled.select("_parts").mapInArrow(run, "part long, entry long, n long, total array<long>")
    width = books.shape[2]
    return partial.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")
    ).collect()


def train_codebooks(scaled: DataFrame, first: list[list[int]], rounds: int = ROUNDS) -> np.ndarray:
    """Entries by part position, entry and component, starting from the parts of the vectors ``first``.

    The driver holds the codebooks only: ``PARTS * len(first)`` entries.
    """
    books = np.array(first, np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for row in _sums(scaled, books):
            books[row["part"], row["entry"]] = [total // row["n"] for total in row["total"]]
    return books


def compress(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part x entry x component) trained on all of them.

    The codes have ``key``, ``code`` (two hex digits a part), ``error`` (squared distance to the entries
    that stand for the vector), ``label_error`` (the errors summed over the rows with the same label,
    null labels together) and ``codebooks_sha256`` (of the components in order, joined by commas).

    The codebooks start from the vectors with the smallest keys, ties by the vector. Vectors that are
    null or hold null or non-finite components are dropped, and so are those with another length than
    the first one, or a length that can't be cut into equal parts. Repeated rows count each time.
    Scaled components beyond 2**28 count as that. No vectors give no rows.
    """
    table = vectors.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"), F.col(label).alias("_label"))
    scaled = _scaled(table, "_vector").filter((F.size("_parts") > 0) & (F.size("_parts") % PARTS == 0))
    length = scaled.orderBy("_key", "_parts").select(F.size("_parts")).first()
    scaled = stored(scaled.filter(F.size("_parts") == (length[0] if length else 0)).drop("_vector"), "vectors")
    schema = f"{key} {vectors.schema[key].dataType.simpleString()}, code string, error long, label_error long, codebooks_sha256 string"
    first = [row["_parts"] for row in scaled.orderBy("_key", "_parts").limit(ENTRIES).select("_parts").collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((PARTS, 0, 0), np.int64)
    books = train_codebooks(scaled, first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch)
            codes, error = np.empty((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for part in range(PARTS):
                _, leaf, _, entry, distance = nearest(rows[:, part], books[part])
                codes[:, part] = entry[leaf]
                error += distance[leaf]
            code = pa.array([row.tobytes().hex() for row in codes], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("_label"), code, pa.array(error)], names=["_key", "_label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in scaled.schema}
    coded = stored(scaled.mapInArrow(run, f"_key {types['_key']}, _label {types['_label']}, code string, error long"), "vector-codes")
    salt = F.array(*map(F.lit, range(SALTS)))
    totals = coded.groupBy(F.col("_label").alias("_same")).agg(F.sum("error").alias("label_error")).withColumn("_copy", F.explode(salt))
    salted = coded.withColumn("_salt", F.pmod(F.xxhash64("_key", "code"), F.lit(SALTS)).cast("int"))
    joined = salted.join(totals, F.col("_label").eqNullSafe(F.col("_same")) & (F.col("_salt") == F.col("_copy")))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return joined.select(F.col("_key").alias(key), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")), books


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``."""
    codes, _ = compress(read_table(spark, folder, "embeddings"))
    return codes
