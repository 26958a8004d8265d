"""Texts as bytes: appending computed columns to a table, and words with their hashes.

Word boundaries and hashes are found for a whole batch at once with array arithmetic over the
UTF-8 bytes, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are worked on in pieces whose arrays fit the processor's cache.
PIECE_BYTES = 512 << 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Lower-cases A-Z and leaves every other byte alone.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

#: Bytes of a word when words end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of a word when words are digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Random odd base and random values of the bytes for the polynomial hash of a word.
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def fold_case(text):
    """The column with A-Z in lower case, other characters untouched."""
    return F.translate(text, UPPER, LOWER)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, and where each text starts (one more entry: the end).

    A null text has no bytes.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, a longer text alone in its batch."""
    for batch in batches:
        _, starts = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def with_columns(
    docs: DataFrame, columns: str, compute: Callable[[pa.RecordBatch], list[pa.Array]], text: str = "text"
) -> DataFrame:
    """``docs`` with the columns declared in ``columns`` (DDL), computed batch by batch.

    A column of ``docs`` with the name of a new one is replaced.
    """
    added = T.StructType.fromDDL(columns)
    taken = {f.name.lower() for f in added}
    rest = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *compute(batch)], names=[*batch.schema.names, *added.names]
            )

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, *added.fields]))


class Words:
    """The words of a batch of texts: their bytes, place, text number and 64-bit hash."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        data, offsets = text_bytes(texts)
        self.data = FOLD[data]
        inside = word_bytes[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        first[filled] = inside[filled]
        last[filled[1:] - 1] = inside[filled[1:] - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        #: Number of the first word of each text; one more entry: the number of words.
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = self._hashes()

    def _hashes(self, step: int = 1 << 20) -> np.ndarray:
        """A word's hash: the polynomial of its bytes, taken from running sums over the data."""
        out, done = np.empty(len(self.starts), np.uint64), 0
        while done < len(out):
            at = self.starts[done]
            until = max(done + 1, int(np.searchsorted(self.ends, at + step, "right")))
            size = int(self.ends[until - 1] - at)
            count = max(step, 1 << size.bit_length())
            powers, inverses = _powers(BASE, count), _powers(pow(BASE, -1, 2**64), count)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(VALUES[self.data[at : at + size]] * powers[:size], out=sums[1:])
            start, end = self.starts[done:until] - at, self.ends[done:until] - at
            out[done:until] = mixed((sums[end] - sums[start]) * inverses[start])
            done = until
        return out

    def text(self, word: int, count: int) -> bytes:
        """``count`` words from ``word`` on, joined by blanks."""
        return b" ".join(
            self.data[s:e].tobytes() for s, e in zip(self.starts[word : word + count], self.ends[word : word + count])
        )


@lru_cache(4)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
