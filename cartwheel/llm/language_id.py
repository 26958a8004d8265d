"""Language identification by a small bidirectional recurrent network over bytes.

A gated recurrent unit reads each stretch of bytes forwards, another one backwards, and a
softmax layer labels every position; a document's probabilities are the means over its
positions. The network is written in numpy and trained by backpropagation through time on a
bounded sample of labelled stretches. Tasks then label whole texts, many stretches at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.arrow_text import FOLD, text_bytes, with_columns
from cartwheel.llm.stages import stored
from cartwheel.sources.tables import read_table

UNITS = 8
STRETCH = 64
SAMPLE_PER_LANGUAGE = 1500


def squash(x: np.ndarray) -> np.ndarray:
    """Softsign, which bounds the units like the hyperbolic tangent at a fraction of its cost."""
    return x / (1 + np.abs(x))


def slope_of_gate(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


class Direction:
    """One gated recurrent unit. The input weights are a table with a row for each byte.

    The columns of both weights belong to the update gate, the reset gate and the candidate.
    """

    def __init__(self, rng: np.random.Generator, units: int):
        self.weights = [
            rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32),
            rng.normal(0, 0.5 / units**0.5, (units, 3 * units)).astype(np.float32),
        ]

    def run(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after every step for ``data`` (steps, stretches)."""
        table, recurrent = self.weights
        n = len(recurrent)
        state = np.zeros((data.shape[1], n), np.float32)
        out = np.empty((*data.shape, n), np.float32)
        for t, column in enumerate(data):
            given, before = table.take(column, axis=0, mode="clip"), state @ recurrent
            gate = squash(given[:, : 2 * n] + before[:, : 2 * n]) * 0.5 + 0.5
            update, reset = gate[:, :n], gate[:, n:]
            new = squash(given[:, 2 * n :] + reset * before[:, 2 * n :])
            if keep is not None:
                keep.append((column, state, before[:, 2 * n :], update, reset, new))
            state = state + update * (new - state)
            out[t] = state
        return out

    def gradients(self, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time from the slopes at the states."""
        recurrent, out = self.weights[1], [np.zeros_like(w) for w in self.weights]
        back = np.zeros_like(slopes[0])
        for (column, state, before, update, reset, new), slope in zip(reversed(kept), slopes[::-1]):
            back = back + slope
            d_new = back * update * (1 - np.abs(new)) ** 2
            d_gates = [back * (new - state) * slope_of_gate(update), d_new * before * slope_of_gate(reset)]
            d_before = np.hstack([*d_gates, d_new * reset])
            out[1] += state.T @ d_before
            np.add.at(out[0], column, np.hstack([*d_gates, d_new]))
            back = back * (1 - update) + d_before @ recurrent.T
        return out


class Network:
    """Labels every byte of many stretches of equal length."""

    def __init__(self, labels: list[str], units: int = UNITS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.forward, self.backward = Direction(rng, units), Direction(rng, units)
        self.out = rng.normal(0, 0.3, (2 * units + 1, len(labels))).astype(np.float32)

    def probabilities(self, data: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (steps, stretches, labels), and the states they come from."""
        ahead = self.forward.run(data, keep and keep[0])
        behind = self.backward.run(data[::-1], None if keep is None else keep[1])[::-1]
        states = np.concatenate([ahead, behind, np.ones((*data.shape, 1), np.float32)], axis=2)
        scores = states @ self.out
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def _summed(self, data: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Sums of the probabilities over the positions ``inside``; labels lie outermost for speed."""
        ahead, behind = self.forward.run(data), self.backward.run(data[::-1])[::-1]
        n = ahead.shape[2]
        scores = self.out[:n].T @ ahead.reshape(-1, n).T + self.out[n : 2 * n].T @ behind.reshape(-1, n).T + self.out[2 * n :].T
        scores = np.exp(scores - scores.max(axis=0))
        scores *= inside.ravel() / scores.sum(axis=0)
        return scores.reshape(-1, *data.shape).sum(axis=1).T

    def train(self, data: np.ndarray, labels: np.ndarray, steps: int = 350, batch: int = 192, rate: float = 0.01) -> None:
        """Adam on random batches of stretches ``data`` (steps, stretches)."""
        rng = np.random.default_rng(2)
        weights = [*self.forward.weights, *self.backward.weights, self.out]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, steps + 1):
            rows = rng.integers(0, data.shape[1], batch)
            kept = ([], [])
            chances, states = self.probabilities(data[:, rows], kept)
            chances[:, np.arange(batch), labels[rows]] -= 1
            chances /= chances.shape[0] * batch
            slopes = chances @ self.out.T
            n = len(self.forward.weights[1])
            found = [
                *self.forward.gradients(kept[0], slopes[:, :, :n]),
                *self.backward.gradients(kept[1], slopes[::-1, :, n : 2 * n]),
                np.einsum("tbs,tbl->sl", states, chances),
            ]
            for weight, slope, (mean, square) in zip(weights, found, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def documents(self, texts: pa.Array, stretch: int = STRETCH) -> np.ndarray:
        """Mean probabilities over all bytes of each text (zeros for a text without bytes)."""
        data, bounds = text_bytes(texts)
        sums = np.zeros((len(texts), len(self.labels)))
        lengths = np.diff(bounds)
        count = -(-lengths // stretch)
        text_of = np.repeat(np.arange(len(texts)), count)
        starts = bounds[text_of] + stretch * (np.arange(len(text_of)) - np.repeat(np.cumsum(count) - count, count))
        padded = np.concatenate([FOLD[data], np.full(stretch, 32, np.uint8)])
        for first in range(0, len(starts), 1024):
            at, own = starts[first : first + 1024], text_of[first : first + 1024]
            places = at + np.arange(stretch)[:, None]
            inside = places < bounds[own + 1]
            np.add.at(sums, own, self._summed(np.where(inside, padded[places], 32), inside))
        return sums / np.maximum(lengths, 1)[:, None]


def train_network(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Network | None:
    """A network for the languages of ``labelled`` (``text``, ``lang``); none if there are none.

    It learns every language of the labels, each from one stretch, at a random place, of at most
    ``per_language`` different texts, so what the driver gets is bounded. Copies of a text count once.
    """
    known = labelled.filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - STRETCH, F.lit(1))) + 1
    stretch = F.substring("text", place.cast("int"), F.lit(STRETCH))
    texts = stored(known.select("lang", F.xxhash64("text", F.lit(1)).alias("at"), stretch.alias("text")).distinct(), "stretches")
    counts = texts.groupBy("lang").count()
    # a few more than needed are drawn, so that only those are put in order
    drawn = texts.join(F.broadcast(counts), "lang").filter(F.shiftrightunsigned("at", 12) / F.lit(2.0**52) * F.col("count") < 1.2 * per_language)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("at", "text"))
    sample = sorted(drawn.withColumn("turn", turn).filter(F.col("turn") <= per_language).select("at", "lang", "text").collect())
    if not sample:
        return None
    labels = sorted({r["lang"] for r in sample})
    network = Network(labels)
    data = np.full((len(sample), STRETCH), 32, np.uint8)
    for row, r in zip(data, sample):
        own = FOLD[np.frombuffer(r["text"].encode()[:STRETCH], np.uint8)]
        row[: len(own)] = own
    network.train(data.T, np.array([labels.index(r["lang"]) for r in sample]))
    return network


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the probability of that language) to ``docs``.

    Only ``text`` is looked at, from its first byte to its last. A null text, a text without a
    letter, and any text if there is no network get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array(["und"] * len(batch)), pa.array([0.0] * len(batch))]
        chances = shared.value.documents(batch.column("text"))
        return [pa.array(np.array(shared.value.labels, object)[chances.argmax(1)], pa.string()), pa.array(np.clip(chances.max(1), 0, 1))]

    found = with_columns(docs, "lang_pred string, score double", compute)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumn("lang_pred", F.when(letters, F.col("lang_pred")).otherwise("und")).withColumn(
        "score", F.when(letters, F.col("score")).otherwise(0.0)
    )


def held_out(folds: int = 5) -> F.Column:
    """Whether a document is kept from training: its id's checksum is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = train_network(docs.filter(~held_out()))
    return identify(docs.select("doc_id", "text"), network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
