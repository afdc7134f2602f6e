"""A trained convolutional text classifier applied to notes with Spark expressions.

The model is a table of filters over windows of successive words.  A filter's
response to a window is a sum of one part for each of its words, so the parts
are computed once for each word of the vocabulary.  Scoring a text then only
looks up and adds these parts, whatever the width of the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.bounded import broadcast_if_bounded
from cohortspark.operators.tokens import words

#: Rows of a vocabulary that is broadcast with the responses of all filters.
RESPONSES_MAX_ROWS = 200_000


@dataclass(frozen=True)
class NoteClassifier:
    """Filters (one list of weights for each word of a window), their biases and their weights for each class."""

    kernels: list[list[list[float]]]
    biases: list[float]
    outputs: list[list[float]]


def load_classifier(filters: DataFrame, window: int = 3) -> NoteClassifier:
    """The model in a table of (filter_id, kernel, bias, output); a kernel holds the weights of ``window`` words."""
    rows = filters.orderBy("filter_id").collect()
    width = len(rows[0]["kernel"]) // window
    kernels = [[list(r["kernel"][j * width:(j + 1) * width]) for j in range(window)] for r in rows]
    return NoteClassifier(kernels, [r["bias"] for r in rows], [list(r["output"]) for r in rows])


def dot(vector: str, weights: list[float]) -> Column:
    """Dot product; components that the vector lacks count as zero."""
    parts = F.zip_with(F.col(vector), F.array(*map(F.lit, weights)), lambda x, w: F.coalesce(x.cast("double") * w, F.lit(0.0)))
    return F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)


def class_scores(texts: DataFrame, text_col: str, vocabulary: DataFrame, model: NoteClassifier, key: str = "hadm_id") -> DataFrame:
    """(key, scores, predicted) for every non-NULL text of ``texts``; ``key`` is unique.

    Each word and those after it, zeros past the end, form a window.  A
    filter's level is its mean positive response over all windows, 0 for a text
    without words.  A class's score is the sum of the levels times the filters'
    weights for it; equal scores give the first class.
    """
    window, filters = len(model.kernels[0]), range(len(model.kernels))
    found = texts.where(F.col(text_col).isNotNull()).select(key, words(F.col(text_col)).alias("words"))
    shifted = [F.slice("words", j + 1, F.greatest(F.size("words") - j, F.lit(0))).alias(f"w{j}") for j in range(window)]
    # The first list is the longest, so the others end in NULLs.
    windows = found.select(key, *shifted).select(key, F.inline(F.arrays_zip(*[f"w{j}" for j in range(window)])))
    windows = windows.groupBy(key, *[f"w{j}" for j in range(window)]).agg(F.count("*").alias("times"))
    responses = vocabulary.select("token", *[F.array(*[dot("vector", model.kernels[f][j]) for f in filters]).alias(f"r{j}") for j in range(window)])
    responses = responses.checkpoint()
    for j in range(window):
        part = responses.select(F.col("token").alias(f"w{j}"), f"r{j}")
        windows = windows.join(broadcast_if_bounded(part, RESPONSES_MAX_ROWS), f"w{j}", "left")
    levels = []
    for f in filters:
        response = sum((F.coalesce(F.get(f"r{j}", F.lit(f)), F.lit(0.0)) for j in range(window)), F.lit(model.biases[f]))
        levels.append((F.sum(F.greatest(response, F.lit(0.0)) * F.col("times")) / F.sum("times")).alias(f"level{f}"))
    levelled = found.select(key).join(windows.groupBy(key).agg(*levels), key, "left")
    scores = [sum((F.coalesce(f"level{f}", F.lit(0.0)) * F.lit(model.outputs[f][c]) for f in filters), F.lit(0.0)) for c in range(len(model.outputs[0]))]
    scored = levelled.select(key, F.array(*scores).alias("scores"))
    return scored.withColumn("predicted", (F.array_position("scores", F.array_max("scores")) - 1).cast("int"))
