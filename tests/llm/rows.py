"""Small invented corpora for the tests; no text is real."""

from __future__ import annotations

import random

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("ra", "vi", "do", "pe") for c in ("n", "s", "lt", "rk", "")]
LETTERS = {"xx": "abcdefg", "yy": "nopqrstu"}


def prose(rng: random.Random, n: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark, rows):
    """``rows`` of (doc_id, text, source) with more columns, some of which have names that operators use themselves."""
    rows = [(i, t, s, 1, "x", 0.5) for i, t, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, component_id string, score double")
