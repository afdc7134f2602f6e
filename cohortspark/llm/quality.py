"""Text quality from random-indexing word vectors, pooled per document and judged by a small calibrated network."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import crc_remainder, labelled_sample
from cohortspark.llm.word_arrays import SPACES, slices, words

#: Words are split at white space; signs are what stands between letters, digits and white space.
STREAMS = (SPACES, SPACES + bytes(c for c in range(128) if chr(c).isalnum()) + bytes(range(128, 256)))
DIMENSIONS, HIDDEN, VOCABULARY = 24, 24, 30_000
TRAINING_DOCS = 8_000


class WordVectors:
    """Random indexing: each word has a sparse random vector, and its meaning is the sum of its neighbours' vectors."""

    def __init__(self, hashes: np.ndarray, before: np.ndarray) -> None:
        known, ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        common = np.sort(np.argsort(-counts, kind="stable")[:VOCABULARY])
        common = common[counts[common] > 1]
        self.known = known[common]
        rng = np.random.default_rng(7)
        random = rng.choice([-1.0, 0.0, 1.0], (len(known), DIMENSIONS), p=[0.1, 0.8, 0.1])
        inner = np.ones(max(0, len(ids) - 1), bool)
        inner[before[1:-1][(before[1:-1] > 0) & (before[1:-1] < len(ids))] - 1] = False
        a, b = ids[:-1][inner], ids[1:][inner]
        sums = [np.bincount(a, random[b, d], len(known)) + np.bincount(b, random[a, d], len(known)) for d in range(DIMENSIONS)]
        vectors = np.stack(sums, 1)[common] + random[common]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
        # The last component marks words outside the vocabulary.
        self.vectors = np.zeros((len(common) + 1, DIMENSIONS + 1), np.float32)
        self.vectors[:-1, :-1] = vectors
        self.vectors[-1, -1] = 1

    def pooled(self, hashes: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The mean vector of the words of each row; zeros for rows without words."""
        out = np.zeros((len(before) - 1, DIMENSIONS + 1), np.float32)
        sizes = np.diff(before)
        if len(hashes):
            at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
            at = np.where(self.known[at] == hashes, at, len(self.known)) if len(self.known) else np.zeros(len(hashes), np.int64)
            out[sizes > 0] = np.add.reduceat(self.vectors[at], before[:-1][sizes > 0]) / sizes[sizes > 0, None]
        return out


class QualityModel:
    """Word vectors for words and signs, and a two-layer network on their means."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, epochs: int = 150) -> None:
        self.streams = []
        for separators in STREAMS:
            found = [words(data, offsets, separators) for data, offsets in slices(texts)]
            sizes = np.concatenate([np.diff(b) for _, b in found]) if found else np.zeros(0, np.int64)
            hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64)
            self.streams.append(WordVectors(hashes, np.r_[0, np.cumsum(sizes)]))
        x, y = self.features(texts), np.asarray(labels, np.float64)
        self.mean, self.spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        self.temperature = 1.0
        rng = np.random.default_rng(11)
        self.layers = [rng.normal(0, 0.2, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
        if len(y):
            held = rng.random(len(y)) < 0.2
            self.train((x[~held] - self.mean) / self.spread, y[~held], epochs, rng)
            self.calibrate(self.logits(x[held]), y[held])

    def features(self, texts: pa.Array) -> np.ndarray:
        rows = []
        for data, offsets in slices(texts):
            found = [words(data, offsets, s) for s in STREAMS]
            ratio = np.log1p(np.diff(found[1][1]) / np.maximum(1, np.diff(found[0][1])))
            rows.append(np.c_[tuple(v.pooled(*f) for v, f in zip(self.streams, found)) + (ratio,)])
        return np.concatenate(rows) if rows else np.zeros((0, 2 * DIMENSIONS + 3))

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
        """Adam on the logistic loss, in batches of 256."""
        first, second, step = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers], 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for low in range(0, len(y), 256):
                a, t, step = x[order[low : low + 256]], y[order[low : low + 256]], step + 1
                h = np.tanh(a @ self.layers[0] + self.layers[1])
                error = (1 / (1 + np.exp(-np.clip(h @ self.layers[2] + self.layers[3], -30, 30))) - t) / len(t)
                back = error[:, None] * self.layers[2] * (1 - h * h)
                slopes = [a.T @ back + 1e-4 * self.layers[0], back.sum(0), h.T @ error + 1e-4 * self.layers[2], error.sum(keepdims=True)]
                for k, g in enumerate(slopes):
                    first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
                    self.layers[k] -= 0.003 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh((x - self.mean) / self.spread @ self.layers[0] + self.layers[1])
        return h @ self.layers[2] + self.layers[3]

    def calibrate(self, logits: np.ndarray, y: np.ndarray) -> None:
        """The temperature under which the probabilities of texts outside the training are likeliest."""
        if len(y):
            loss = lambda t: np.mean(np.logaddexp(0, logits / t) - y * logits / t)
            self.temperature = min(np.geomspace(0.5, 8, 60), key=loss)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.features(texts)) / self.temperature, -30, 30)))


def scorer(model: QualityModel) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, most_docs: int = TRAINING_DOCS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, text).

    The model learns from about ``most_docs`` documents with a label
    ``quality`` outside the held-out fifth. The score depends on the text
    alone; null and empty texts are texts without words. Without labels all
    scores lie near one half. An empty table gives no rows.
    """
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    known = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    sample = labelled_sample(docs, known, most_docs).toArrow().combine_chunks()
    score = F.arrow_udf(scorer(QualityModel(sample["text"], sample["label"].to_numpy())), "double")("text")
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
