"""Byte-level BPE: texts to token ids and back, exact for pre-tokens of any length.

A pre-token's bytes form a linked list of parts. Pairs that a merge rule joins wait in one bucket
for each rule; a bitmap over the ranks tells which buckets hold any, and the first set bit is the
next rule. A merge changes the pairs on both sides; their old entries stay in the queue and are
skipped when they come up. So a merge costs the same in a pre-token of ten bytes and of ten million.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.arrow_text import with_columns
from cartwheel.sources.tables import read_table

#: How the public 50,000-token byte-level vocabularies split a text into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ranks in one word of the bitmap's lower level, as a power of two.
WORD_BITS = 8
#: Words remembered by each Python worker, twice, in about 100 MB; and the longest one remembered.
MEMO_WORDS, MEMO_LENGTH = 300_000, 40
#: Characters of a text that are split at a time.
BLOCK = 1 << 20


def ends_white(text: str) -> bool:
    """Whether the last character is white space; Python also counts U+001C to U+001F as such."""
    return text[-1:].isspace() and not "\x1c" <= text[-1] <= "\x1f"


def stretches(text: str) -> list[str]:
    """``text`` in parts that start at a blank with a word before it.

    No pre-token reaches from a word into the white space after it, so each part splits alone.
    """
    out, pending = [], []
    for part in text.split(" "):
        pending.append(part)
        if part and not ends_white(part):
            out.append(" ".join(pending))
            pending = [""]
    return out + [" ".join(pending)] if len(pending) > 1 or not out else out


class Table:
    """A byte string for each id, kept in one array so that many are joined at once."""

    def __init__(self, values: list[bytes]):
        self.data = np.frombuffer(b"".join(values), np.uint8)
        self.sizes = np.array([len(v) for v in values], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray) -> bytes:
        out = []
        for block in np.split(ids, range(BLOCK, len(ids), BLOCK)):
            sizes = self.sizes[block]
            shift = self.starts[block] - (np.cumsum(sizes) - sizes)
            out.append(self.data[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out)


class Codec:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file, without special tokens."""

    def __init__(self, ranks_file: str, split: str = SPLIT):
        with open(ranks_file, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = {rank: token for token, rank in self.ranks.items()}
        ids = range(max(tokens) + 1)
        self.tokens = Table([tokens.get(i, b"") for i in ids])
        self.decimals = Table([b"%d " % i for i in ids])
        #: Rank of the rule for each two bytes, or -1.
        self.byte_pairs = np.array([self.ranks.get(bytes(two), -1) for two in product(range(256), repeat=2)])
        self.split = regex.compile(split)
        #: Ids, as bytes, of words that follow a blank: those met lately, and those met before them.
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of pre-tokens, which share one queue."""
        rank_of, data = self.ranks.get, b"".join(words)
        ends = list(accumulate(map(len, words)))
        n = len(data)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # Marks where words start and end, which no pair may reach over.
        border = bytearray(n + 1)
        border[0] = 1
        for end in ends:
            border[end] = 1
        values = np.frombuffer(data, np.uint8).astype(np.int64)
        ranks = np.full(n, -1)
        ranks[:-1] = self.byte_pairs[values[:-1] << 8 | values[1:]]
        ranks[np.array(ends, np.int64) - 1] = -1
        pair = ranks.tolist()
        order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
        waiting, starts = np.unique(ranks[order], return_index=True)
        places, starts = order.tolist(), [*starts.tolist(), len(order)]
        buckets = {rank: places[a:b] for rank, a, b in zip(waiting.tolist(), starts, starts[1:])}
        low_bits, bitmap, top = (1 << WORD_BITS) - 1, {}, 0
        for rank in buckets:
            bitmap[rank >> WORD_BITS] = bitmap.get(rank >> WORD_BITS, 0) | 1 << (rank & low_bits)
        for word in bitmap:
            top |= 1 << word
        while top:
            word = (top & -top).bit_length() - 1
            bits = bitmap[word]
            first = bits & -bits
            rank = word << WORD_BITS | first.bit_length() - 1
            bucket, lowest = buckets[rank], rank
            # A merge can make a pair of lower rank possible, which then comes first.
            while bucket and lowest == rank:
                left = heappop(bucket)
                if pair[left] != rank:
                    continue
                right = after[left]
                end = after[left] = after[right]
                pair[right] = pair[left] = -1
                for place in (left, before[left]):
                    if place == left:
                        if border[end]:
                            continue
                        before[end] = left
                        new = rank_of(data[left : after[end]])
                    elif border[left]:
                        continue
                    else:
                        new = rank_of(data[place:end])
                    if new is None:
                        pair[place] = -1
                        continue
                    pair[place] = new
                    queue = buckets.get(new)
                    if queue:
                        heappush(queue, place)
                        continue
                    buckets[new] = [place]
                    high = new >> WORD_BITS
                    bitmap[high] = bitmap.get(high, 0) | 1 << (new & low_bits)
                    top |= 1 << high
                    if new < lowest:
                        lowest = new
            if not bucket:
                bitmap[word] &= ~first
                if not bitmap[word]:
                    top &= ~(1 << word)
        out, place = [], 0
        for stop in ends:
            ids = []
            while place < stop:
                ids.append(rank_of(data[place : after[place]]))
                place = after[place]
            out.append(ids)
        return out

    def _ids(self, parts: list[str]) -> list[bytes]:
        """Ids, as bytes, of each of some stretches of text."""
        split = [[token.encode() for token in self.split.findall(part)] for part in parts]
        new = list({token for tokens in split for token in tokens if token not in self.ranks})
        merged = dict(zip(new, self.merge(new)))
        return [
            np.array([i for token in tokens for i in merged.get(token) or (self.ranks[token],)], "<u4").tobytes()
            for tokens in split
        ]

    def _block(self, text: str) -> bytes:
        first, *words = text.split(" ")
        last = words.pop() if words else None
        found = list(map(self.memo.get, words))
        new = {word for word, ids in zip(words, found) if ids is None}
        made = {word: self.older[word] for word in new if word in self.older}
        new = list(new.difference(made))
        if any(not word or ends_white(word) for word in [first, *new]):
            return b"".join(self._ids(stretches(text)))
        edges = [first] if last is None else [first, " " + last]
        ids = self._ids(edges + [" " + word for word in new])
        made.update(zip(new, ids[len(edges) :]))
        if made:
            found = [made[word] if known is None else known for word, known in zip(words, found)]
            if len(self.memo) > MEMO_WORDS:
                self.memo, self.older = {}, self.memo
            self.memo.update((word, value) for word, value in made.items() if len(word) <= MEMO_LENGTH)
        return b"".join([ids[0], *found, *ids[1 : len(edges)]])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        out, start = [], 0
        while start < len(text):
            end = text.find(" ", start + BLOCK)
            while end > 0 and ends_white(text[end - 1]):
                end = text.find(" ", end + 1)
            end = end if end > 0 else len(text)
            out.append(self._block(text[start:end]))
            start = end
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.tokens.join(ids)


@lru_cache(2)
def codec(ranks_file: str, split: str = SPLIT) -> Codec:
    """The codec of a file, read once in each Python worker."""
    return Codec(ranks_file, split)


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", split: str = SPLIT) -> DataFrame:
    """``docs`` with ``ids array<int>``, the tokens of each whole text; a null text has none.

    Rows are kept as they are, repeated ones too; an older column ``ids`` is replaced. The file must
    lie at the same path on every executor.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = codec(ranks_file, split).encode
        ids = [encode(value or "") for value in batch.column(text).to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
        flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat))]

    return with_columns(docs, "ids array<int>", compute, text)


def decode_ids(tokens: DataFrame, ranks_file: str, ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded binary``: the bytes that the ids stand for; null ids give none."""
    schema = tokens.drop("decoded").schema.add("decoded", "binary")

    def run(batches):
        decode = codec(ranks_file).decode
        for batch in batches:
            values = [decode(np.array(value or [], np.int64)) for value in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], names=schema.names)

    return tokens.drop("decoded").mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """For each document: number of tokens, and checksums of its ids and of the decoded ids.

    Ids are encoded and decoded in one pass, so that they never leave the task. Columns: doc_id,
    n_tokens, ids_sha256 (of the decimal ids with blanks between them), decoded_sha256.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        words = codec(ranks_file)
        counts, sums, decoded = [], [], []
        for value in batch.column("text"):
            ids = words.encode(value.as_py() or "")
            counts.append(len(ids))
            sums.append(hashlib.sha256(words.decimals.join(ids)[:-1]).hexdigest())
            decoded.append(hashlib.sha256(words.decode(ids)).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(sums, pa.string()), pa.array(decoded, pa.string())]

    found = with_columns(docs.select("doc_id", "text"), "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
    return found.drop("text")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all ``documents`` by the public 50,000-token vocabulary."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, folder, "documents"), ranks_file)
