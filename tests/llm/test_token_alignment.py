"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from cohortspark.llm import token_alignment

from .rows import documents, prose


@pytest.fixture(scope="module")
def pair():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb") for n in (token_alignment.A_FILE, token_alignment.B_FILE)]
    with files[0], files[1]:
        return token_alignment.TokenizerPair(*(f.read() for f in files))


def plain_groups(pair, text):
    """The groups of a text, encoded as a whole, as lists of A and B ids."""
    if not text or "▁" in text:
        return []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    groups, i, j, x, y = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if x <= y:
            groups[-1][0].append(a[i])
            x, i = x + len(pair.a_bytes[a[i]]), i + 1
        else:
            groups[-1][1].append(b[j])
            y, j = y + len(pair.b_bytes[b[j]]), j + 1
        if x == y:
            groups.append(([], []))
    return groups[:-1]


def expected(pair, rows):
    found = [(i, plain_groups(pair, text)) for i, text, _ in rows]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in found]
    counts = Counter(p for doc in links for p in doc)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for (i, groups), doc in zip(found, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(doc.values()),
               sum(n for p, n in doc.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in doc.items()),
               hashlib.sha256(written.encode()).hexdigest() if written else "")


ODD = [
    None, "", " ", "  two  spaces ", "\n \n a\tb \r\n", "a  b  c", "mark ▁ here", "<|endoftext|> </s> <0x41>", "don't '  s 12 345,6!!  ??",
    "日本語のテキスト 🙂🙂 é é", "x" * 3000, "ab" * 2000, "\x00\x01 \x1c z", "  " * 900 + "end", "¿qué? " * 3000,
]


@pytest.mark.parametrize("broadcast", [token_alignment.BROADCAST_PAIRS, 300])
def test_alignment_of_words_equals_that_of_whole_texts(spark, monkeypatch, pair, broadcast):
    rng = random.Random(4)
    rows = [(k, prose(rng, rng.choice([3, 40, 900])), "s") for k in range(60)]
    rows += [(100 + k, t, "s") for k, t in enumerate(ODD)] + [(7, rows[7][1], "s"), (7, "again", "s"), (None, "no id", "s")]
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(token_alignment.with_pair_counts, "__defaults__", (broadcast,))
    found = token_alignment.alignment_report(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(pair, rows), key=str)


def test_repeated_ids_of_large_groups_are_counted_first(monkeypatch):
    a, b = np.array([1, 2, 1, 5, 1]), np.array([3, 3, 4, 3])
    ends = np.array([3, 4]), np.array([2, 3])
    whole = token_alignment.linked(a, b, *ends, np.array([0, 0]), (10, 10))
    monkeypatch.setattr(token_alignment, "MANY_PAIRS", 2)
    counted = token_alignment.linked(a, b, *ends, np.array([0, 0]), (10, 10))
    assert [x.tolist() for x in whole] == [x.tolist() for x in counted]
    assert dict(zip(whole[1].tolist(), whole[2].tolist())) == {13: 5, 14: 2, 23: 2, 24: 1, 53: 2, 54: 1}


def test_no_documents_give_no_rows(spark, pair):
    assert token_alignment.alignment_report(documents(spark, [])).count() == 0
