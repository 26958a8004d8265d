"""Finding benchmark passages in training texts.

Every run of ten words of a benchmark item is a window; a shorter item is one window. The
windows' hashes go to all tasks as a small set, each task slides over the words of its texts,
and a hash that is met is verified word by word before the words count as hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.arrow_text import ALPHANUMERIC, BASE, Words, with_columns
from cartwheel.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
FOUND = "n_words long, hits array<struct<first:long,end:long>>, items array<string>"


def window_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, as far as there are so many."""
    count = max(0, len(words.hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words.hashes[k : k + count]
    return out


class Windows:
    """The windows of some benchmark items, by number of words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        #: Number of words of a window -> its text -> the items that hold it.
        self.items: dict[int, dict[bytes, set[str | None]]] = {}
        #: Number of words of a window -> which values the low bits of its hash take.
        self.seen: dict[int, np.ndarray] = {}
        for (item, _), first, count in zip(items, words.bounds, words.counts):
            length = min(size, int(count))
            for word in range(first, first + count - length + 1) if count else ():
                self.items.setdefault(length, {}).setdefault(words.text(word, length), set()).add(item)
        for length in self.items:
            texts = Words(pa.array([t.decode() for t in self.items[length]], pa.string()), ALPHANUMERIC)
            self.seen[length] = np.zeros(1 << FILTER_BITS, bool)
            self.seen[length][window_hashes(texts, length)[texts.bounds[:-1]] & np.uint64((1 << FILTER_BITS) - 1)] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, set[str | None]]]:
        """First word, number of words and items of every window that occurs."""
        for length, windows in self.items.items():
            hashes = window_hashes(words, length)
            inside = words.text_of[: len(hashes)] == words.text_of[length - 1 :]
            for word in np.flatnonzero(self.seen[length][hashes & np.uint64((1 << FILTER_BITS) - 1)] & inside):
                if items := windows.get(words.text(word, length)):
                    yield word, length, items


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``n_words``, ``hits`` and ``items`` to ``docs``.

    ``hits`` are the stretches of words (first, end exclusive) that lie in a window of an item
    of ``benchmark`` (``item_id``, ``text``); ``items`` names the items met, each once.
    A-Z are lower-cased and punctuation ends a word. A null or empty text has no words and no
    hits; an item without words is ignored; an item without an id marks words but isn't named.

    The benchmark goes to the tasks in blocks of about ``block_bytes`` of text, one pass over
    the texts' words each, so a benchmark of any size takes a bounded part of their memory.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.filter(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "hits", "items")]
    found = docs.select(*rest, F.expr("array()").cast("array<struct<first:long,end:long>>").alias("hits"), F.expr("array()").cast("array<string>").alias("items"))
    for block in range(max(1, blocks)):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block).collect()
        found = _scan(found, docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in own], window)))
    return found


def _scan(docs: DataFrame, windows) -> DataFrame:
    """Adds what the texts hold of one block of windows to what earlier blocks found."""
    before = docs.withColumnsRenamed({"hits": "_hits_before", "items": "_items_before"})

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words = Words(batch.column("text"), ALPHANUMERIC)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        items = [set(x) for x in batch.column("_items_before").to_pylist()]
        for row, spans in enumerate(batch.column("_hits_before").to_pylist()):
            for span in spans:
                change[words.bounds[row] + span["first"]] += 1
                change[words.bounds[row] + span["end"]] -= 1
        for word, length, names in windows.value.find(words):
            change[word] += 1
            change[word + length] -= 1
            items[words.text_of[word]] |= names
        hit = np.cumsum(change[:-1]) > 0
        first, last = hit.copy(), hit.copy()
        same = words.text_of[1:] == words.text_of[:-1]
        first[1:] &= ~(hit[:-1] & same)
        last[:-1] &= ~(hit[1:] & same)
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        origin = words.bounds[words.text_of[first]]
        spans = pa.StructArray.from_arrays([pa.array(first - origin), pa.array(last - origin)], ["first", "end"])
        return [
            pa.array(words.counts, pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.bounds), pa.int32()), spans),
            pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())),
        ]

    return with_columns(before, FOUND, compute).drop("_hits_before", "_items_before")


def n_hit() -> F.Column:
    """Number of words in ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])


def remove_passages(found: DataFrame, max_share: float = 1.0) -> DataFrame:
    """Texts found by ``find_passages`` without the words that were hit.

    A document of which more than ``max_share`` was hit goes altogether. Each removed stretch
    leaves a blank; a null text stays null.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words, texts = Words(batch.column("text"), ALPHANUMERIC), batch.column("text").to_pylist()
        at = np.concatenate([[0], np.cumsum([len((t or "").encode()) for t in texts])])
        for row, spans in enumerate(batch.column("hits").to_pylist()):
            if spans:
                data, kept, done = texts[row].encode(), [], 0
                for span in spans:
                    word = words.bounds[row]
                    kept.append(data[done : words.starts[word + span["first"]] - at[row]])
                    done = words.ends[word + span["end"] - 1] - at[row]
                texts[row] = b" ".join([*kept, data[done:]]).decode()
        return [pa.array(texts, pa.string())]

    # the new text is computed from the old one, so it takes its name only afterwards
    kept = found.filter(n_hit() <= F.col("n_words") * F.lit(max_share))
    return with_columns(kept, "_text_left string", compute).drop("text").withColumnRenamed("_text_left", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how many words of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark")).drop("text")
    return found.select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        "items",
    )
