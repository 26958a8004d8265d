"""Token ids in files that give any token without decoding its neighbours.

Ids are kept as directly addressable codes. An id is split into 8-bit chunks, lowest first.
Level 0 holds the first chunk of every id, level 1 the second chunk of the ids that have one,
and so on. A bitmap per level marks the ids that continue, and a directory with the number of
marks before every 512th place says where an id's next chunk lies. The codes of a few hundred
thousand ids form a segment, stored with the ids and lengths of its documents as one row of a
Parquet file, so any storage that Spark can write will do.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartwheel.llm.arrow_text import pieces
from cartwheel.sources.tables import read_table
from cartwheel.sources.workspace import scratch_path

SEGMENT_TOKENS = 1 << 18
RANK_STEP = 512
#: Words remembered by each Python worker, twice, in about 50 MB.
MEMO_WORDS = 150_000
SEGMENT = "shard int, ahead long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids.

    Layout, little-endian: number of ids, number of levels, then for each level its length,
    and for each level its chunks, bitmap and directory.
    """
    rest, levels = ids.astype(np.uint32), []
    while len(rest) or not levels:
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(more)])[:-1:RANK_STEP] if len(rest) else np.zeros(0)
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes() + marks.tobytes() + before.astype("<u4").tobytes()))
        rest = rest[more] >> 8
        if not len(rest):
            break
    head = struct.pack(f"<QI{len(levels)}Q", len(ids), len(levels), *[n for n, _ in levels])
    return head + b"".join(body for _, body in levels)


def _levels(codes: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Length of each level and where its chunks, bitmap and directory start."""
    _, count = struct.unpack_from("<QI", codes)
    at = 12 + 8 * count
    for n in struct.unpack_from(f"<{count}Q", codes, 12):
        marks, ranks = at + n, at + n + (n + 7) // 8
        yield n, at, marks, ranks
        at = ranks + 4 * (-(-n // RANK_STEP))


def token_at(codes: bytes, place: int) -> int:
    """The id at ``place``, read from one chunk per level."""
    value = shift = 0
    if not 0 <= place < struct.unpack_from("<Q", codes)[0]:
        raise IndexError(place)
    for _, chunks, marks, ranks in _levels(codes):
        value |= codes[chunks + place] << shift
        shift += 8
        if not codes[marks + place // 8] >> place % 8 & 1:
            break
        block = place // RANK_STEP
        start = marks + block * RANK_STEP // 8
        bits = int.from_bytes(codes[start : marks + place // 8 + 1], "little") & ((1 << place % RANK_STEP) - 1)
        place = struct.unpack_from("<I", codes, ranks + 4 * block)[0] + bits.bit_count()
    return value


def unpack(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    out, at, shift = np.zeros(struct.unpack_from("<Q", codes)[0], np.uint32), None, 0
    for n, chunks, marks, _ in _levels(codes):
        part = np.frombuffer(codes, np.uint8, n, chunks).astype(np.uint32) << np.uint32(shift)
        at = np.arange(n) if at is None else at
        out[at] |= part
        at = at[np.unpackbits(np.frombuffer(codes, np.uint8, (n + 7) // 8, marks), count=n, bitorder="little").view(bool)]
        shift += 8
    return out


class WordEncoder(dict):
    """Ids (as little-endian 32-bit bytes) of the lower-case words met lately.

    For tokenizers that lower-case texts and never join characters across blanks or line ends, a
    text's ids are those of its words in a row. Letters and the punctuation after them are looked up
    apart, and Latin letters go straight to the merge model. Whether a tokenizer is of that kind is
    tried out on a few texts; any other one gets whole texts.
    """

    letters = re.compile(r"[a-zß-öø-ÿ]+")
    word = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]+)")
    trials = ["The CAT, and the dog.", "A  b\nC d ", "Ünï É 12,5 (x) a-b it's", "aB Cd EF. aB", "1 2 3 \U0001f600 !? don't"]

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.by_word = all(self._words(text) == self._whole(text) for text in self.trials)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        coded = self.older.get(word)
        if coded is None:
            if self.letters.fullmatch(word):
                plain = word if word.isascii() else self.as_bytes(word)[0][0]
                ids = [t.id for t in self.model.tokenize(plain)]
                coded = struct.pack(f"<{len(ids)}I", *ids)
            elif parts := self.word.fullmatch(word):
                return self[parts[1]] + self[parts[2]]
            else:
                coded = self._whole(word)
        if len(self) > MEMO_WORDS:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        if len(word) < 64:
            self[word] = coded
        return coded

    def _words(self, text: str) -> bytes:
        # These two change by what is around them, or into two characters.
        if "\u03a3" not in text and "\u0130" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        return self._words(text) if self.by_word else self._whole(text)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process, which keeps its words from task to task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Writes the ids of every text, ``end_id`` after each, to ``path`` in ascending ``doc_id`` order.

    A null or empty text is just its end. Null ids come first; rows with equal ids lie side by
    side, ordered by text. The tokenizer file must exist on every executor.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        shard, ahead = TaskContext.get().partitionId(), 0
        ids, lengths, parts, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            codes = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "ahead": ahead, "n_tokens": size, "doc_ids": ids, "lengths": lengths, "codes": codes}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in pieces(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                part = words.encode(text or "") + end
                ids.append(doc_id)
                lengths.append(len(part) // 4)
                parts.append(part)
                size += lengths[-1]
                if size >= SEGMENT_TOKENS:
                    yield flush()
                    ahead, ids, lengths, parts, size = ahead + size, [], [], [], 0
        if ids:
            yield flush()

    schema = pa.schema([
        ("shard", pa.int32()), ("ahead", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()),
    ])
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(segments, SEGMENT)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments written to ``path``, with ``start``: how many ids lie before each.

    Only the shards' totals are summed up and broadcast, one small row for each task that wrote.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before_shard")
    )
    return stored.join(F.broadcast(shards), "shard").withColumn("start", F.col("before_shard") + F.col("ahead"))


def token_documents(segments: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = unpack(row["codes"]).astype("<u4"), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return segments.select("doc_ids", "lengths", "codes", "start").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def write_and_read(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Writes ``docs`` to new token files in the scratch folder and describes what they hold."""
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_documents(read_token_files(spark, path))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files of the corpus."""
    return write_and_read(spark, read_table(spark, folder, "documents"))
