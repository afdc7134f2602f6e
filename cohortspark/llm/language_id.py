"""Language identification by a small convolutional network on the bytes of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import crc_remainder, in_share
from cohortspark.llm.word_arrays import slices

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 8
BATCH = 256
TRAINING_DOCS = 1_000


def windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of the texts in windows of fixed length, padded with zeros, and the number of windows before each text."""
    for data, offsets in slices(texts):
        sizes = np.diff(offsets)
        before = np.r_[0, np.cumsum(-(-sizes // WINDOW))]
        out = np.zeros(before[-1] * WINDOW, np.uint8)
        out[np.arange(len(data)) + np.repeat(before[:-1] * WINDOW - offsets[:-1], sizes)] = data
        yield out.reshape(-1, WINDOW), before


class ByteNetwork:
    """Filters of several widths over bytes, the largest answer of each in a window, and a softmax over languages.

    A filter's answer is a sum of one table entry for each byte it covers,
    which is a convolution over bytes in one-hot form.
    """

    def __init__(self, languages: Sequence[str]) -> None:
        rng = np.random.default_rng(5)
        self.languages = list(languages)
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(self.languages))).astype(np.float32)

    def pooled(self, batch: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest answer of each filter in each window and, for training, where it was given."""
        best, places = [np.ones((len(batch), 1), np.float32)], []
        for w, table in zip(WIDTHS, self.tables):
            span = WINDOW - w + 1
            total = table[0].take(batch[:, :span], 0)
            for k in range(1, w):
                total += table[k].take(batch[:, k : k + span], 0)
            if where:
                places.append(total.argmax(1))
            best.append(total.max(1))
        return np.concatenate(best, 1), places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def train(self, data: np.ndarray, labels: np.ndarray, epochs: int = 12) -> None:
        """Adam on the cross-entropy of windows."""
        rng = np.random.default_rng(3)
        weights = [*self.tables, self.out]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for low in range(0, len(data), BATCH):
                batch, step = data[order[low : low + BATCH]], step + 1
                pooled, places = self.pooled(batch, where=True)
                error = self.probabilities(pooled)
                error[np.arange(len(batch)), labels[order[low : low + BATCH]]] -= 1
                error /= len(batch)
                back = (error @ self.out.T) * (pooled > 0)
                slopes = []
                for n, (w, place) in enumerate(zip(WIDTHS, places)):
                    slope, given = np.zeros_like(self.tables[n]), back[:, 1 + n * FILTERS : 1 + (n + 1) * FILTERS]
                    for k in range(w):
                        covered = np.take_along_axis(batch, place + k, 1)
                        np.add.at(slope[k], (covered, np.arange(FILTERS)), given)
                    slopes.append(slope)
                slopes.append(np.maximum(pooled, 0).T @ error)
                for k, g in enumerate(slopes):
                    first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g * g
                    weights[k] -= 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)

    def predict(self, texts: pa.Array) -> pa.Array:
        """The likeliest language of each text and its mean probability over all windows."""
        names, scores = [], []
        for data, before in windows(texts):
            found = [self.probabilities(self.pooled(data[i : i + BATCH])[0]) for i in range(0, len(data), BATCH)]
            sizes = np.diff(before)
            mean = np.full((len(sizes), len(self.languages)), 1 / len(self.languages))
            if found:
                mean[sizes > 0] = np.add.reduceat(np.concatenate(found), before[:-1][sizes > 0]) / sizes[sizes > 0, None]
            names += [self.languages[i] for i in mean.argmax(1)]
            scores.append(mean.max(1))
        scores = np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def learn_languages(docs: DataFrame, most_docs: int = TRAINING_DOCS) -> ByteNetwork | None:
    """A network from about ``most_docs`` texts of each language outside the held-out third; None if no language is known."""
    known = docs.where("lang is not null and text <> ''").where(crc_remainder(F.col("doc_id"), 3) != 1)
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most_docs / n))])
    sample = known.where(in_share(F.col("doc_id"), 1.0) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000))
    table = sample.select("text", "lang").toArrow().combine_chunks()
    network = ByteNetwork(sorted(sizes))
    labels, data, done = np.array([network.languages.index(x) for x in table["lang"].to_pylist()], int), [], 0
    chosen = []
    for found, before in windows(table["text"]):
        # Long texts give as many windows as short ones at most: four, from all over the text.
        sizes = np.diff(before)
        rows = np.repeat(np.arange(len(sizes)), np.minimum(sizes, 4))
        at = before[rows] + (np.arange(len(rows)) - np.searchsorted(rows, rows)) * sizes[rows] // np.minimum(sizes, 4)[rows]
        data.append(found[at])
        chosen.append(labels[done + rows])
        done += len(sizes)
    if data:
        network.train(np.concatenate(data), np.concatenate(chosen))
    return network


def predictor(network: ByteNetwork) -> Callable[[pa.Array], pa.Array]:
    def predict(texts: pa.Array) -> pa.Array:
        return network.predict(texts)

    return predict


def languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for each row of ``docs`` (doc_id, text, lang).

    The prediction depends on the whole text alone. Null texts and those without a letter
    are ``und`` with score 0, and so are all if no language is known. An empty
    table gives no rows.
    """
    network = learn_languages(docs)
    found = F.lit(None).cast("struct<lang: string, score: double>")
    if network:
        found = F.arrow_udf(predictor(network), "lang string, score double")("text")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", (crc_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), lettered.alias("lettered"), found.alias("found"))
    use = F.col("lettered") & F.col("found").isNotNull()
    return rows.select(
        "doc_id",
        "held_out",
        F.when(use, F.col("found.lang")).otherwise("und").alias("lang_pred"),
        F.when(use, F.col("found.score")).otherwise(0.0).alias("score"),
    )
