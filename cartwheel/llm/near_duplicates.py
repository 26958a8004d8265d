"""Near-duplicate documents by MinHash with tensored banding.

Banding puts documents into one table per group of minhashes and compares those that share a
key. Here the tables' keys are pairs: two small collections of sub-keys are computed, and every
sub-key of the first is combined with every one of the second. 12 + 12 sub-keys of three
minhashes give 144 tables of six minhashes each, from 72 minhashes instead of 864. Two
documents of similarity 0.8 share a key with probability 0.9996, of 0.85 with 0.99998.

Candidates are confirmed on their whole shingle sets. Only links that join groups matter for
the result, so the documents that share a key are first compared with one of them. Then, pass by
pass, a few documents of every key that is still split into groups are compared with all of the
key's other groups. They are taken from outside the key's largest group, so each one that belongs
there is found by its own comparison. Every pass picks others and skips pairs compared before.

A key leaves the passes once all of it is in one group or all pairs that matter were compared. The
passes end when one finds hardly any link. Keys that are then still left are settled by an exact join:
two sets that are similar enough must share one of their rarest shingles, so all documents of these
keys are joined by those, and every pair found is compared.

Texts are only fetched for pairs that can be similar enough. Every set has a sketch of 1,024 bits, in
which each shingle flips one. Two sets differ in at least as many shingles as their sketches differ in
bits, so most pairs just below the limit are ruled out without their texts, and no link is lost.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.arrow_text import NOT_SPACE, Words, mixed, pieces, with_columns
from cartwheel.llm.graphs import components
from cartwheel.llm.stages import stored
from cartwheel.operators.repeats import split_marked
from cartwheel.sources.tables import read_table

SUBKEYS = 12
SUBKEY_MINHASHES = 3
PIVOTS = 4
#: Passes go on while more than one in so many of the compared pairs is a link.
LEAST_YIELD = 20
#: Words of 64 bits in the sketch of a set.
SKETCH_WORDS = 16
#: Shingles are counted in so many classes to tell rare ones from common ones.
CLASSES = 1 << 20
SEEDS = np.random.default_rng(7).integers(1, 2**63, (2 * SUBKEYS * SUBKEY_MINHASHES, 2), np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and where each text's begin (and the end).

    A shingle is ``size`` words in a row; a text of fewer words, but not none, is one shingle.
    """
    words = Words(texts, NOT_SPACE)
    count = np.where(words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1))
    text_of = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(text_of)) - np.repeat(np.cumsum(count) - count, count) + words.bounds[text_of]
    length = np.minimum(words.counts, size)[text_of]
    shingles = length.astype(np.uint64)
    for k in range(size):
        more = k < length
        shingles[more] = mixed(shingles[more] * np.uint64(0x9FB21C651E98DF25) + words.hashes[first[more] + k])
    bounds = np.concatenate([[0], np.cumsum(count)])
    for start, end in zip(bounds[:-1], bounds[1:]):
        shingles[start:end].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
    return shingles[new], np.searchsorted(text_of[new], np.arange(len(count) + 1))


def table_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sub-keys of every text with shingles: both collections, one after the other."""
    filled = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(filled), 2 * SUBKEYS), np.uint64)
    for i, (add, times) in enumerate(SEEDS if len(filled) else ()):
        least = np.minimum.reduceat((shingles ^ add) * times, filled)
        key = i // SUBKEY_MINHASHES
        out[:, key] = mixed(out[:, key] * np.uint64(0x9FB21C651E98DF25) + least + np.uint64(key))
    return out


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``SKETCH_WORDS`` for each text: a bit is set if an odd number of shingles fall on it."""
    out = np.zeros((len(bounds) - 1) * SKETCH_WORDS, np.uint64)
    places = mixed(shingles)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    word = text_of * SKETCH_WORDS + ((places >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (places & np.uint64(63)))
    return out.reshape(-1, SKETCH_WORDS)


def _can_be_similar(x: str, y: str, similarity: int) -> Column:
    """Whether the sizes ``n`` and sketches of two sets allow the similarity; true for all pairs that have it."""
    bits = [F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH_WORDS)]
    apart = F.greatest(functools.reduce(Column.__add__, bits), F.abs(F.col(f"{x}.n") - F.col(f"{y}.n")))
    return (100 + similarity) * apart <= (100 - similarity) * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def _sign(docs: DataFrame, size: int) -> DataFrame:
    """Adds ``n_shingles``, ``node`` (the same for equal sets), ``subkeys`` and ``sketch`` to the texts."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        shingles, bounds = shingle_sets(batch.column("text"), size)
        counts = np.diff(bounds)
        filled, node = counts > 0, np.zeros(len(counts), np.uint64)
        if filled.any():
            node[filled] = mixed(np.add.reduceat(shingles, bounds[:-1][filled]))
        ends = np.concatenate([[0], np.cumsum(filled)]).astype(np.int32) * 2 * SUBKEYS
        return [
            pa.array(counts, pa.int64()),
            pa.array(node.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(table_keys(shingles, bounds).ravel().view(np.int64))),
            pa.ListArray.from_arrays(
                pa.array(np.arange(len(counts) + 1) * SKETCH_WORDS, pa.int32()), pa.array(sketches(shingles, bounds).ravel().view(np.int64))
            ),
        ]

    return with_columns(docs, "n_shingles long, node long, subkeys array<long>, sketch array<long>", compute)


def _marked(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Adds ``possible`` to the pairs ``a``, ``b``: whether their texts have to be compared."""
    of = lambda name: nodes.select(F.col("node").alias(name), F.struct("n", "sketch").alias(f"of_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", _can_be_similar("of_a", "of_b", similarity).alias("possible"))


def _similar(pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame], size: int, similarity: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets are similar enough."""
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    left = pairs.join(texts.toDF("a", "text_a"), "a")
    both = left.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(pieces(batches, "text_a"), "text_b"):
            b = batch.column("b").to_numpy()
            new = np.concatenate([[True], b[1:] != b[:-1]])  # rows come in runs of the same b
            one, ones = shingle_sets(batch.column("text_a"), size)
            other, others = shingle_sets(batch.column("text_b").filter(pa.array(new)), size)
            linked = np.zeros(len(b), bool)
            for row, run in enumerate(np.cumsum(new) - 1):
                x, y = one[ones[row] : ones[row + 1]], other[others[run] : others[run + 1]]
                if 100 * min(len(x), len(y)) >= similarity * max(len(x), len(y)):
                    both_sets = np.sort(np.concatenate([x, y]))
                    common = np.count_nonzero(both_sets[1:] == both_sets[:-1])
                    linked[row] = 100 * common >= similarity * (len(both_sets) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return both.mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per document.

    Two documents are linked when their shingle sets have at least ``similarity`` percent of
    their union in common; words end at ASCII white space and A-Z are lower-cased.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks its document.

    A null text and a text without words have no shingles and no links. Rows with equal ids
    are one document per text: they share a component only if they are linked, and then each
    is ``kept`` if its id is the smallest. A null id is larger than any other, and a row with one is
    ``kept`` if no row of its component has an id. Other columns of ``docs`` are ignored.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    signed = stored(_sign(own, shingle_words).drop("text"), "signatures")
    # documents with equal sets are one node; the text of one of them stands for it
    nodes = stored(
        signed.filter("n_shingles > 0").groupBy("node").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("at"), F.first("subkeys").alias("subkeys"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")),
        "nodes",
    )
    named = nodes.select("node", F.col("at.doc_id").alias("id"), F.col("at.text_hash").alias("hash"))

    def texts_of(some: DataFrame) -> DataFrame:
        at = named.join(some, "node", "left_semi")
        # only texts that share a mark with a wanted one are shuffled
        near, _ = split_marked(own, at.select(F.hash("id", "hash").alias("_hash")), ["doc_id", "text_hash"])
        return near.join(at, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).dropDuplicates(["node"]).select("node", "text")

    members = stored(_shared_keys(nodes), "members")
    links, compared, groups = None, None, nodes.select("node", F.col("node").alias("group"))
    for turn in itertools.count():
        if turn:
            members = stored(_split_keys(members, groups), "members")
            pivots = stored(_pivots(members, turn), "pivots")
        pairs = _open_pairs(members, pivots) if turn else _first_pairs(members)
        pairs = stored(_marked(pairs.join(compared, ["a", "b"], "left_anti") if turn else pairs, nodes, similarity), "pairs")
        found = stored(_similar(pairs.filter("possible").drop("possible"), texts_of, shingle_words, similarity), "links")
        compared, links = (compared.union(pairs.drop("possible")), links.union(found)) if turn else (pairs.drop("possible"), found)
        groups = _groups(nodes, links)
        if turn:
            members = _unsettled(members, pivots)
            if found.count() * LEAST_YIELD <= pairs.count():
                break
    rest = stored(_split_keys(members, groups).select("node", "group").distinct().join(nodes.select("node", "sketch"), "node"), "unsettled")
    rest = rest.join(texts_of(rest), "node")
    pairs = stored(_rare_pairs(rest, shingle_words, similarity).join(compared, ["a", "b"], "left_anti"), "pairs")
    found = stored(_similar(pairs, texts_of, shingle_words, similarity), "links")
    if not found.isEmpty():
        groups = _groups(nodes, links.union(found))
    named = nodes.join(groups, "node").groupBy("group").agg(F.min("at.doc_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(groups.join(named, "group").select("node", "component_id"), "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def _groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``group`` for all nodes; one without links is a group of its own."""
    joined = components(links).toDF("node", "group")
    return stored(nodes.select("node").join(joined, "node", "left").select("node", F.coalesce("group", "node").alias("group")), "groups")


def _repeated(keys: DataFrame) -> DataFrame:
    """The rows (``node``, ``key``) whose key several nodes have."""
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    return keys.join(shared.select("key"), "key")


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """``key`` and ``node`` for all table keys that several nodes have.

    A table key can only be shared if both its sub-keys are, so only those are combined.
    """
    subkeys = _repeated(nodes.select("node", F.posexplode("subkeys").alias("place", "key")))
    of = lambda own: F.collect_list(F.when(own, F.col("key")))  # at most SUBKEYS of them
    pairs = subkeys.groupBy("node").agg(of(F.col("place") < SUBKEYS).alias("x"), of(F.col("place") >= SUBKEYS).alias("y"))
    pairs = pairs.select("node", "x", F.explode("y").alias("y")).select("node", "y", F.explode("x").alias("x"))
    return _repeated(pairs.select("node", F.xxhash64("x", "y").alias("key")))


def _split_keys(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``group`` for the keys whose nodes are in several groups.

    Groups only grow, so a key that is whole once stays so, and later passes need not look at it.
    """
    own = members.select("key", "node").join(groups, "node")
    split = own.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    return own.join(split.select("key"), "key").select("key", "node", "group")


def _first_pairs(members: DataFrame) -> DataFrame:
    """Each node with the smallest node that it shares a key with."""
    first = members.groupBy("key").agg(F.min("node").alias("a"))
    return members.join(first, "key").groupBy("node").agg(F.min("a").alias("a")).filter("a < node").toDF("b", "a").select("a", "b")


def _outside_largest(parts: DataFrame, key: str) -> DataFrame:
    """The rows (``key``, ``group``, ``n``, ...) but for the one of each key's largest group."""
    largest = parts.groupBy(key).agg(F.max(F.struct("n", "group")).alias("largest"), F.count("*").alias("parts")).filter("parts > 1")
    return parts.join(largest, key).filter("group != largest.group").drop("largest", "parts")


def _pivots(own: DataFrame, turn: int) -> DataFrame:
    """``key``, ``pivots`` and ``outside`` for every key that is split into groups.

    Pivots are at most ``PIVOTS`` nodes outside the key's largest group, chosen anew for every
    ``turn``; ``outside`` is the number of nodes there. All keys prefer the same nodes, so texts that
    share many keys meet the same few pivots in all of them.
    """
    pivots = [f"pivot{i}" for i in range(PIVOTS)]
    at = F.xxhash64("node", F.lit(turn))
    chosen = [F.min(F.when(F.pmod(at, F.lit(PIVOTS)) == i, F.struct(at.alias("at"), "node", "group"))).alias(p) for i, p in enumerate(pivots)]
    parts = own.groupBy("key", "group").agg(F.count("*").alias("n"), *chosen)
    others = _outside_largest(parts, "key").groupBy("key").agg(F.sum("n").alias("outside"), *[F.min(p).alias(p) for p in pivots])
    return others.select("key", "outside", F.array_compact(F.array(*pivots)).alias("pivots"))


def _open_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pairs of nodes that share a key but no group, one of them a pivot of the key."""
    pairs = members.join(pivots.select("key", F.explode("pivots").alias("pivot")), "key").filter("group != pivot.group")
    return pairs.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()


def _unsettled(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """``key`` and ``node`` for the keys where not every node outside the largest group was a pivot.

    All nodes of the other keys have been compared as far as their groups need it.
    """
    keys = pivots.filter(F.col("outside") > F.size("pivots"))
    return members.join(keys, "key", "left_semi").select("key", "node")


def _class_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall into each of the ``CLASSES``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for batch in pieces(batches, "text"):
            own, n = np.unique(shingle_sets(batch.column("text"), size)[0] & np.uint64(CLASSES - 1), return_counts=True)
            total[own.astype(np.int64)] += n
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], names=["class", "n"])

    found = texts.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CLASSES, np.int64)
    out[found["class"].to_numpy()] = found["n"].to_numpy()
    return out


def _rare_shingles(texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """``node``, ``group``, ``sketch``, ``n`` (the set's size), ``shingle`` and ``first`` for the rarest shingles of each text.

    Of two similar sets, put in the same order, the larger has a common shingle among these, and
    the smaller has it among its ``first``; sets of equal size both have it there.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_class_counts(texts, size))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            n = np.diff(bounds)
            text_of = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((shingles, shared.value[(shingles & np.uint64(CLASSES - 1)).astype(np.int64)], text_of))
            place = np.arange(len(order)) - bounds[:-1][text_of]
            kept = place <= (n - (similarity * n + 99) // 100)[text_of]
            first = place <= (n - (2 * similarity * n + 99 + similarity) // (100 + similarity))[text_of]
            rows = text_of[kept]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows)) for c in ("node", "group", "sketch")), pa.array(n[rows]), pa.array(shingles[order][kept].view(np.int64)), pa.array(first[kept])],
                names=["node", "group", "sketch", "n", "shingle", "first"],
            )

    return texts.select("node", "group", "sketch", "text").mapInArrow(compute, "node long, group long, sketch array<long>, n long, shingle long, first boolean")


def _rare_pairs(texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """All pairs of nodes of different groups that can be similar enough, by size, sketch and rarest shingles."""
    rare = stored(_rare_shingles(texts, size, similarity), "rare-shingles")
    # of two groups, one isn't the shingle's largest
    others = _outside_largest(rare.groupBy("shingle", "group").agg(F.count("*").alias("n")), "shingle").select("shingle", "group")
    x, y = rare.alias("x"), rare.join(others, ["shingle", "group"]).alias("y")
    pairs = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.group") != F.col("y.group"))
        & (F.col("x.first") | (F.col("x.n") > F.col("y.n")))
        & (F.col("y.first") | (F.col("y.n") > F.col("x.n")))
        & _can_be_similar("x", "y", similarity),
    )
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have at least 80 % of their word pairs in common."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
