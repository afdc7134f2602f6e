"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on texts whose look-alike characters are folded."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import crc_remainder, labelled_sample

#: Insults that count even where too few labelled texts hold them.
SEEDS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting")
#: Phrases in which a word of the lexicon is harmless; the longest match wins.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "loser bracket", "worthless cheque")
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("0134578@$€", "oieastbase"))
#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeikvoptux"))
SEED_WEIGHT = 4.0
TRAINING_DOCS = 8_000


class Folding(dict):
    """For ``str.translate``: the lower-case letter that a character stands for, or a space for what is no letter.

    Accented letters stay as they are: in many languages they tell words apart.
    """

    def __missing__(self, code: int) -> str:
        letter = unicodedata.normalize("NFKC", chr(code).lower())[:1]
        letter = SUBSTITUTES.get(letter) or HOMOGLYPHS.get(letter) or letter
        self[code] = letter if letter.isalpha() else " "
        return self[code]


FOLDING = Folding()


def fold(text: str | None) -> str:
    return f" {(text or '').translate(FOLDING)} "


def stems(text: str) -> set[str]:
    """All beginnings of 4 to 10 letters of the words of a folded text."""
    return {w[:n] for w in set(text.split()) for n in range(4, 1 + min(10, len(w)))}


def learn_lexicon(toxic: Sequence[str], clean: Sequence[str]) -> dict[str, float]:
    """Weights of word beginnings that folded toxic texts have far more often than clean ones.

    A weight is the logarithm of the ratio of the two shares of documents. A
    beginning that nearly always goes on in one way counts with what follows,
    and a longer term is kept beside its own beginning only if it says more.
    """
    lexicon = dict.fromkeys(SEEDS, SEED_WEIGHT)
    found = Counter(s for t in toxic for s in stems(t))
    found = {s: n for s, n in found.items() if n >= max(3, len(toxic) // 100)}
    longer: dict[str, int] = {}
    for s, n in found.items():
        longer[s[:-1]] = max(n, longer.get(s[:-1], 0))
    found = {s: n for s, n in found.items() if longer.get(s, 0) < 0.95 * n}
    harmless = Counter(s for t in clean for s in stems(t) if s in found)
    for stem in sorted(found, key=lambda s: (len(s), s)):
        weight = math.log((found[stem] + 0.5) / (len(toxic) + 1) * (len(clean) + 1) / (harmless[stem] + 0.5))
        known = max((lexicon.get(stem[:n], 0.0) for n in range(4, len(stem))), default=0.0)
        if weight >= 3.0 and weight > known + 1.0:
            lexicon[stem] = weight
    return lexicon


class ToxicityModel:
    """A lexicon and the logistic map from a text's matches to a probability."""

    def __init__(self, lexicon: dict[str, float], exceptions: Sequence[str], coefficients: np.ndarray) -> None:
        self.lexicon, self.exceptions, self.coefficients = lexicon, exceptions, coefficients
        self.matcher = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"matcher": None}

    def features(self, text: str | None) -> list[float]:
        """1, and the matched weight in all and for each 100 words, both as logarithms."""
        if self.matcher is None:
            self.matcher = ahocorasick.Automaton()
            for term, weight in self.lexicon.items():
                self.matcher.add_word(f" {term}", weight)
            for phrase in self.exceptions:
                self.matcher.add_word(f" {phrase}", 0.0)
            self.matcher.make_automaton()
        text = fold(text)
        weight = sum(w for _, w in self.matcher.iter_long(text))
        return [1.0, math.log1p(weight), math.log1p(100 * weight / text.count(" "))]

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(x @ self.coefficients, -30, 30)))


def fit_toxicity(texts: Sequence[str | None], labels: Sequence[int], exceptions: Sequence[str] = EXCEPTIONS) -> ToxicityModel:
    """Learns the lexicon and, by Newton steps, the logistic map; without toxic or clean texts the map is a fixed one."""
    folded, y = [fold(t) for t in texts], np.array(labels, float)
    lexicon = learn_lexicon([t for t, l in zip(folded, y) if l], [t for t, l in zip(folded, y) if not l])
    model = ToxicityModel(lexicon, exceptions, np.array([-4.0, 1.5, 1.0]))
    if 0 < y.sum() < len(y):
        x, prior = np.array([model.features(t) for t in texts]), np.diag([0.01, 0.1, 0.1])
        b = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
            b = b + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior, x.T @ (y - p) - prior @ b), -2, 2)
        model.coefficients = b
    return model


def scorer(model: ToxicityModel) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([t.as_py() for t in texts]), pa.float64())

    return score


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """A model from about ``most_docs`` documents with a label ``toxic`` outside the held-out third."""
    known = labels.where(crc_remainder(F.col("doc_id"), 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    sample = labelled_sample(docs, known, most_docs).toArrow()
    return fit_toxicity(sample["text"].to_pylist(), sample["label"].to_pylist())


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, text).

    The score depends on the text alone. Null and empty texts have the score of
    a text without matches. An empty table gives no rows.
    """
    score = F.arrow_udf(scorer(learn_toxicity(docs, labels)), "double")("text")
    return docs.select("doc_id", (crc_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` with a score below ``threshold``, with all their columns."""
    score = F.arrow_udf(scorer(learn_toxicity(docs, labels)), "double")
    return docs.select(F.struct("*").alias("doc"), score("text").alias("score")).where(F.col("score") < threshold).select("doc.*")
