"""Scoring texts by context-tree weighting over bytes.

Every byte is eight binary decisions. Each decision has a tree of contexts: the empty one, the
last byte, the last two, and so on. A node's Krichevsky-Trofimov estimate predicts the next
bit from the bits seen there, and context-tree weighting mixes the estimates of all depths by
how well each has predicted the training texts.

The tree is as deep for a large corpus as for a small one. Its counts are a table, dealt into parts
by the two bytes before the predicted one, and tasks weigh the contexts of one part. Only the contexts
of no byte and of one, at most 65,280 nodes for each bit, are put together in one place.

Texts are scored in blocks. Each block asks for the values of its distinct byte sequences, which are few
beside its bytes, gets them by a join, and then sums them up text by text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.arrow_text import FOLD, NOT_SPACE, Words, pieces, text_bytes
from cartwheel.llm.stages import stored
from cartwheel.sources.tables import read_table

DEPTH = 5
#: About so many bytes of text share one request for values.
BLOCK_BYTES = 48 << 20
#: About so many grams of the tree are weighed by one task.
PART_GRAMS = 1 << 18
#: Distinct keys waiting in a task before they are merged.
MOST_WAITING = 1 << 20
#: Rows of an Arrow batch that goes back to Spark.
BATCH_ROWS = 1 << 16
START, END = 0xFE, 0xFF  # never part of UTF-8
U8 = np.uint64(8)
ROW_BITS = 33  # of a number by monotonically_increasing_id, for the row within its partition


def grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of each text, and its end: the ``depth`` bytes before it and itself.

    Packed into 64 bits: the nearest byte of the context highest, the byte itself lowest.
    Also where each text's begin (one more entry: the end).
    """
    data, bounds = text_bytes(texts)
    starts = bounds[:-1] + np.arange(len(texts)) * (depth + 1)
    ends = starts + depth + np.diff(bounds)
    own = np.ones(len(data) + len(texts) * (depth + 1), bool)
    own[(starts[:, None] + np.arange(depth)).ravel()] = False
    inside = own.copy()
    inside[ends] = False
    padded = np.full(len(own), START, np.uint8)
    padded[inside] = FOLD[data]
    padded[ends] = END
    out = np.zeros(max(0, len(padded) - depth), np.uint64)
    for back in [*range(1, depth + 1), 0]:
        out <<= U8
        out |= padded[depth - back : len(padded) - back]
    return out[own[depth:]], bounds + np.arange(len(texts) + 1)


def _merged(waiting: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all pairs of keys and counts, with their summed counts."""
    keys, n = np.concatenate([k for k, _ in waiting]), np.concatenate([n for _, n in waiting])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


KeysOf = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def key_counts(docs: DataFrame, keys_of: KeysOf) -> DataFrame:
    """``key`` and ``n``: how often each key occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in pieces(batches, "text"):
            waiting.append(np.unique(keys_of(batch.column("text"))[0], return_counts=True))
            if sum(len(k) for k, _ in waiting[1:]) > MOST_WAITING:
                waiting = [_merged(waiting)]
        keys, n = _merged(waiting)
        yield from pa.table({"key": keys.view(np.int64), "n": n}).to_batches(BATCH_ROWS)

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys, sorted; sorting takes far less time and memory here than the hash set of ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def block_keys(texts: DataFrame, keys_of: KeysOf) -> DataFrame:
    """``block`` and ``key``: the distinct keys in the texts of each block.

    Where a block is read by several tasks, each of them gives its own.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> list[pa.RecordBatch]:
            keys = _distinct(np.concatenate(waiting))
            return pa.table({"block": np.full(len(keys), block, np.int64), "key": keys.view(np.int64)}).to_batches(BATCH_ROWS)

        waiting, block = [], None
        for batch in pieces(batches, "text"):
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if waiting and blocks[start] != block:
                    yield from rows()
                    waiting = []
                block = blocks[start]
                waiting.append(_distinct(keys_of(batch.column("text").slice(start, end - start))[0]))
                if sum(map(len, waiting[1:])) > MOST_WAITING:
                    waiting = [_distinct(np.concatenate(waiting))]
        if waiting:
            yield from rows()

    return texts.select("block", "text").mapInArrow(distinct, "block long, key long")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after eight steps up, exact to about 1e-12."""
    shift = np.log(np.prod([x + k for k in range(8)], axis=0))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _above(names: np.ndarray, bit: int) -> np.ndarray:
    """The nodes' parents: a context's last byte lies just above the bits of the prefix."""
    return ((names >> np.uint64(8 + bit)) << np.uint64(bit)) | (names & np.uint64((1 << bit) - 1))


Nodes = tuple[np.ndarray, np.ndarray, np.ndarray]


def _climb(nodes: list[Nodes], bit: int, deeper: np.ndarray | None = None) -> tuple[list, list, np.ndarray]:
    """From the leaves up: each node's parent, its own estimate's weight, and the first level's log probabilities.

    ``nodes`` holds names, bits and ones by depth. ``deeper`` is what the last level's children say, if it has any.
    """
    parents, weights, up = [None] * len(nodes), [None] * len(nodes), np.zeros(0)
    for d in range(len(nodes) - 1, -1, -1):
        names, total, ones = nodes[d]
        up = single = log_gamma(ones + 0.5) + log_gamma(total - ones + 0.5) - np.log(np.pi) - log_gamma(total + 1)
        weights[d] = np.ones(len(names))
        if deeper is not None:
            up = np.logaddexp(single, deeper) - np.log(2)
            weights[d] = np.exp(single - np.log(2) - up)
        if d:
            parents[d] = np.searchsorted(nodes[d - 1][0], _above(names, bit))
            deeper = np.bincount(parents[d], up, len(nodes[d - 1][0]))
    return parents, weights, up


@dataclass
class Top:
    """The contexts of no byte and of one, for one bit: chances, and how the mixture goes on below them."""

    nodes: list[tuple[np.ndarray, np.ndarray]]
    mixed: np.ndarray
    left: np.ndarray


def _descend(nodes: list[Nodes], parents: list, weights: list, mixed: np.ndarray, left: np.ndarray) -> Top:
    """From the root down: the chance of a 1 at every node if no deeper one was seen."""
    out = []
    for (names, total, ones), at, weight in zip(nodes, parents, weights):
        mixed = mixed[at] + left[at] * weight * (ones + 0.5) / (total + 1)
        left = left[at] * (1 - weight)
        out.append((names, mixed + left * 0.5))
    return Top(out, mixed, left)


def _levels(keys: np.ndarray, counts: np.ndarray, depth: int) -> list[list[Nodes]]:
    """By bit, then depth: the nodes' names, how many bits were seen there, and how many of them were 1."""
    out = [[] for _ in range(8)]
    for d in range(depth + 1):
        short = ((keys >> np.uint64(8 * (depth - d + 1))) << U8) | (keys & np.uint64(255))
        own, place = np.unique(short, return_inverse=True)
        n = np.bincount(place, counts, len(own))
        for bit in range(8):
            names = own >> np.uint64(8 - bit)
            first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(own) else np.zeros(0, int)
            ones = n * ((own >> np.uint64(7 - bit)) & np.uint64(1))
            out[bit].append((names[first], *(np.add.reduceat(x, first) if len(own) else x for x in (n, ones))))
    return out


def _top(bit: int, names: np.ndarray, total: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> Top:
    """The top of the tree from its nodes of one byte and what lies below them."""
    root, at = np.unique(_above(names, bit), return_inverse=True)
    nodes = [(root, np.bincount(at, total, len(root)), np.bincount(at, ones, len(root))), (names, total, ones)]
    parents, weights, _ = _climb(nodes, bit, deeper)
    return _descend(nodes, [np.zeros(len(root), int), parents[1]], weights, np.zeros(1), np.ones(1))


class ContextTree:
    """The weighted mixture, frozen after training."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int, tops: list[Top] | None = None):
        """``keys`` are packed grams of ``depth`` context bytes and a byte.

        With ``tops``, by bit, they are a part of a larger tree: all grams with some of its two-byte contexts.
        """
        self.depth = depth
        #: By bit, then depth: the nodes' keys and the chance of a 1 if no deeper node was seen.
        self.nodes: list[list[tuple[np.ndarray, np.ndarray]]] = []
        for bit, levels in enumerate(_levels(keys, counts, depth)):
            top = tops[bit] if tops else Top([], np.zeros(1), np.ones(1))
            own = levels[len(top.nodes) :]
            parents, weights, _ = _climb(own, bit)
            first = own[0][0]
            parents[0] = np.searchsorted(top.nodes[-1][0], _above(first, bit)) if tops else np.zeros(len(first), int)
            self.nodes.append(top.nodes + _descend(own, parents, weights, top.mixed, top.left).nodes)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's byte after its context, from the deepest seen node of every bit."""
        out = np.zeros(len(keys))
        for bit, depths in enumerate(self.nodes):
            chance, open_ = np.full(len(keys), 0.5), np.arange(len(keys))
            for d in range(self.depth, -1, -1):
                names, ones = depths[d]
                if not len(open_) or not len(names):
                    continue
                own = keys[open_]
                own = (((own >> np.uint64(8 * (self.depth - d + 1))) << U8) | (own & np.uint64(255))) >> np.uint64(8 - bit)
                place = np.minimum(np.searchsorted(names, own), len(names) - 1)
                seen = names[place] == own
                chance[open_[seen]] = ones[place[seen]]
                open_ = open_[~seen]
            one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
            out += np.log10(np.where(one, chance, 1 - chance))
        return out


@dataclass
class TreeTable:
    """A trained tree: the counts of its grams by part, and its top, by bit."""

    counts: DataFrame
    parts: int
    depth: int
    tops: list[Top]

    def with_values(self, keys: DataFrame) -> DataFrame:
        """Adds ``value``, the log10 probability of each gram's byte after its context, to a table with a ``key``."""
        keys = stored(keys, "asked")
        shared, depth = keys.sparkSession.sparkContext.broadcast(self.tops), self.depth

        def weigh(table: pa.Table) -> pa.Table:
            grams, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
            tree = ContextTree(grams[n > 0], n[n > 0].astype(np.float64), depth, shared.value)
            asked = grams[n == 0]
            return pa.table({"key": asked.view(np.int64), "value": tree.log10(asked)})

        asked = keys.select("key").distinct().select(_part(depth, self.parts), "key", F.lit(0).cast("long").alias("n"))
        both = self.counts.select("part", "key", "n").union(asked).repartition(self.parts, "part")
        return keys.join(both.groupBy("part").applyInArrow(weigh, "key long, value double"), "key")


def _part(depth: int, parts: int) -> Column:
    """The part of the tree that a gram belongs to, by the two nearest bytes of its context."""
    return F.pmod(F.xxhash64(F.shiftrightunsigned("key", 8 * (depth - 1))), F.lit(parts)).alias("part")


def train_tree(docs: DataFrame, depth: int = DEPTH) -> TreeTable:
    """The tree of all texts of ``docs``, with contexts of ``depth`` bytes, two to seven."""
    if not 2 <= depth <= 7:
        raise ValueError(f"depth must be 2 to 7, not {depth}")
    counts = stored(key_counts(docs, lambda texts: grams(texts, depth)), "grams")
    parts = counts.count() // PART_GRAMS + 1
    counts = counts.select(_part(depth, parts), "key", "n")

    def climb(table: pa.Table) -> pa.Table:
        out = []
        for bit, levels in enumerate(_levels(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), depth)):
            up = _climb(levels[2:], bit)[2]
            names, total, ones = levels[1]
            deeper = np.bincount(np.searchsorted(names, _above(levels[2][0], bit)), up, len(names))
            out.append(pa.table({"bit": np.full(len(names), bit), "name": names.view(np.int64), "total": total, "ones": ones, "deeper": deeper}))
        return pa.concat_tables(out)

    below = counts.repartition(parts, "part").groupBy("part").applyInArrow(climb, "bit long, name long, total double, ones double, deeper double")
    # decimals, so that the sum doesn't depend on the order of the parts
    exact = F.sum(F.col("deeper").cast("decimal(38,9)")).cast("double").alias("deeper")
    table = below.groupBy("bit", "name").agg(F.sum("total").alias("total"), F.sum("ones").alias("ones"), exact).orderBy("bit", "name").toArrow()
    bits, names, *rest = (table[c].to_numpy() for c in ("bit", "name", "total", "ones", "deeper"))
    tops = [_top(bit, names[bits == bit].view(np.uint64), *(c[bits == bit] for c in rest)) for bit in range(8)]
    return TreeTable(counts, parts, depth, tops)


class Lookup:
    """A hash table from keys to values: places are tried in turn until one is free."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        self.keys, self.values = np.append(keys, np.uint64(0)), np.append(values, missing)
        self.shift = np.uint64(64 - max(4, int(len(keys) * 3).bit_length()))
        self.table = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        open_, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(open_):
            free = self.table[slot] < 0
            self.table[slot[free]] = open_[free]
            missed = self.table[slot] != open_
            open_, slot = open_[missed], (slot[missed] + 1) % len(self.table)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in ``values``; the last one, -1, if it is missing."""
        slot = self._slot(keys)
        out = self.table[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.table)
            out[open_] = self.table[slot[open_]]
            open_ = open_[(out[open_] >= 0) & (self.keys[out[open_]] != keys[open_])]
        return out


@dataclass
class Terms:
    """Something that is summed over a text: its keys, and how a table of keys gets their ``value``, if they have one."""

    keys_of: KeysOf
    with_values: Callable[[DataFrame], DataFrame]
    missing: float = 0.0


def with_sums(docs: DataFrame, terms: dict[str, Terms], columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and a struct for each of ``terms``.

    It holds the number ``n`` of the text's keys, of those ``found`` with a value, and the values' ``sum``.
    """
    size, rows = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    block_rows = max(1, rows * BLOCK_BYTES // max(size, 1))
    numbered = docs.coalesce(size // BLOCK_BYTES + 1).withColumn("row", F.monotonically_increasing_id())
    within = F.col("row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    # a partition's rows lie in order, so a block's do, too
    texts = stored(numbered, "texts").withColumn("block", F.col("row") - within + F.floor(within / block_rows))
    found = []
    for i, own in enumerate(terms.values()):
        found.append(own.with_values(block_keys(texts, own.keys_of)).select("block", F.lit(i).alias("term"), "key", "value"))
    answers = found[0]
    for more in found[1:]:
        answers = answers.union(more)
    schema = T.StructType([*docs.select(*columns).schema.fields, *[T.StructField(name, T.StructType.fromDDL("n long, found long, sum double")) for name in terms]])
    kinds = [(t.keys_of, t.missing) for t in terms.values()]

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        term, keys, values = (answers[c].to_numpy() for c in ("term", "key", "value"))
        lookups = [Lookup(keys[term == i].view(np.uint64), values[term == i], missing) for i, (_, missing) in enumerate(kinds)]
        out = []
        for batch in pieces(block.sort_by("row").to_batches(), "text"):
            sums = []
            for (keys_of, _), lookup in zip(kinds, lookups):
                keys, bounds = keys_of(batch.column("text"))
                places = lookup.places(keys)
                total = lambda x: np.add.reduceat(np.append(x, 0), bounds[:-1]) * (np.diff(bounds) > 0)
                sums.append(
                    pa.StructArray.from_arrays(
                        [pa.array(np.diff(bounds), pa.int64()), pa.array(total(places >= 0), pa.int64()), pa.array(total(lookup.values[places]), pa.float64())],
                        names=["n", "found", "sum"],
                    )
                )
            out.append(pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *sums], names=schema.names))
        del lookups, answers, keys, values, term
        pa.default_memory_pool().release_unused()  # the worker is kept for later tasks
        return pa.Table.from_batches(out)

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)


def tree_terms(tree: TreeTable) -> Terms:
    """Every byte and the end of a text, with their log10 probabilities."""
    depth = tree.depth
    return Terms(lambda texts: grams(texts, depth), tree.with_values)


def score_texts(docs: DataFrame, tree: TreeTable) -> DataFrame:
    """Adds ``score``, the log10 probability of the whole text and its end, and ``n_bytes``.

    A null text counts as empty: only its end is scored. A-Z are lower-cased.
    """
    rest = [c for c in docs.columns if c.lower() not in ("score", "n_bytes")]
    return with_sums(docs.select(*rest), {"tree": tree_terms(tree)}, rest).select(*rest, F.col("tree.sum").alias("score"), (F.col("tree.n") - 1).alias("n_bytes"))


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's begin (and the end)."""
    words = Words(texts, NOT_SPACE)
    return words.hashes, words.bounds


@dataclass
class WordBaseline:
    """How often each word occurs in the training texts, adding one to every count. A text's end is one more token."""

    counts: DataFrame
    tokens: int
    distinct: int
    ends: int

    def chance(self, count: Column) -> Column:
        return F.log10((count + 1) / F.lit(float(self.tokens + self.distinct + 1)))

    def terms(self) -> Terms:
        known = self.counts.select("key", self.chance(F.col("n")).alias("value"))
        return Terms(word_keys, lambda keys: keys.join(known, "key"), -float(np.log10(self.tokens + self.distinct + 1)))


def train_words(docs: DataFrame) -> WordBaseline:
    counts = stored(key_counts(docs, word_keys), "words")
    ends = docs.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    return WordBaseline(counts, words + ends, distinct + (ends > 0), ends)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to the context tree and to the word baseline.

    Both learn from six sevenths of the documents, chosen by the checksum of the id.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    training = docs.filter(~held_out)
    words = train_words(training)
    return with_sums(docs, {"tree": tree_terms(train_tree(training)), "words": words.terms()}, ["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("tree.sum").alias("score"),
        (F.col("tree.n") - 1).alias("n_bytes"),
        (F.col("words.n") + 1).alias("n_tokens"),
        (F.col("words.found") + int(words.ends > 0)).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("words.sum") + words.chance(F.lit(words.ends))).alias("base_score"),
    )
