import re

import numpy as np
import pytest

from cohortspark.operators import tokens

WORD = re.compile(r"[^\W]+")

VOCAB = [("unk", 0, [0.0, 0.0]), ("the", 1, [1.0, 2.0]), ("patient", 2, [0.5, -1.0]),
         ("bp", 3, [2.0, 0.0]), ("café", 4, [-1.0, 1.0]), ("x_1", 5, [3.0, 3.0])]

# Made-up note texts: punctuation, accents, underscores, digits, an empty text and a NULL.
TEXTS = [
    (1, "The patient's BP: 120/80, the café x_1!"),
    (2, "   ...   "),
    (3, None),
    (4, "the the THE unknownword 42"),
    (5, "Patient\nstable;\tbp ok"),
]


def _frames(spark):
    vocab = spark.createDataFrame(VOCAB, "token string, token_id int, vector array<float>")
    texts = spark.createDataFrame(TEXTS, "hadm_id long, all_notes string")
    return texts, vocab


def _ids(text):
    lookup = {t: i for t, i, _ in VOCAB}
    return [lookup.get(w, 0) for w in WORD.findall(text.lower())]


@pytest.mark.parametrize("length,padding", [(4, "right"), (4, "left"), (20, "right"), (None, "right")])
def test_encode_matches_python_split(spark, length, padding):
    texts, vocab = _frames(spark)
    got = {r.hadm_id: (r.token_ids, r.n_words) for r in tokens.encode_words(texts, vocab, length=length,
                                                                              padding=padding).collect()}
    assert set(got) == {1, 2, 4, 5}
    for hid, text in TEXTS:
        if text is None:
            continue
        ids = _ids(text)
        if length is None:
            exp = ids
        elif padding == "right":
            exp = ids[:length] + [0] * max(0, length - len(ids))
        else:
            kept = ids[-length:] if ids else []
            exp = [0] * (length - len(kept)) + kept
        assert got[hid] == (exp, len(ids)), hid


def test_mean_embedding_counts_unknown_words_as_zero(spark):
    texts, vocab = _frames(spark)
    got = {r.hadm_id: r.embedding for r in tokens.mean_embedding(texts, vocab).collect()}
    vec = {i: v for _, i, v in VOCAB}
    for hid, text in TEXTS:
        if text is None:
            assert hid not in got
            continue
        ids = _ids(text)
        exp = np.mean([vec[i] for i in ids], axis=0) if ids else np.zeros(2)
        assert np.allclose(got[hid], exp), hid


def test_length_profile_matches_numpy_histogram(spark):
    rng = np.random.default_rng(5)
    lengths = list(rng.integers(0, 300, size=120)) + [0, 299]
    rows = [(i, " ".join(["w"] * int(n)), "one word" if i % 2 else None) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "hadm_id long, all_notes string, first_notes string")
    got = {(r.column_name, r.bin): (r.bin_lo, r.bin_hi, r.notes) for r in tokens.length_profile(df).collect()}
    counts, edges = np.histogram(lengths, bins=50, range=(min(lengths), max(lengths)))
    exp = {("all_notes", b): (edges[b], edges[b + 1], c) for b, c in enumerate(counts) if c}
    exp[("first_notes", 0)] = (2.0, 2.0, sum(1 for i in range(len(lengths)) if i % 2))
    assert set(got) == set(exp)
    for k, (lo, hi, c) in exp.items():
        assert got[k][2] == c and got[k][0] == pytest.approx(lo) and got[k][1] == pytest.approx(hi), k


def test_pad_batches_pads_to_longest_in_batch(spark):
    rows = [(int(h), [int(h)] * int(n)) for h, n in zip(range(100, 123), [3, 0, 5, 1, 2, 7, 1, 1, 4, 2, 2, 6,
                                                                          1, 9, 3, 3, 0, 2, 5, 1, 1, 1, 8])]
    df = spark.createDataFrame(rows, "hadm_id long, token_ids array<int>")
    got = {r.hadm_id: r for r in tokens.pad_batches(df, batch_size=5).collect()}
    for pos, (h, ids) in enumerate(rows):
        batch = pos // 5
        longest = max(len(x) for _, x in rows[batch * 5:(batch + 1) * 5])
        r = got[h]
        assert r.batch == batch
        assert r.token_ids == ids + [0] * (longest - len(ids))
        assert r.mask == [1] * len(ids) + [0] * (longest - len(ids))


def test_word_dropout_is_repeatable_and_near_rate(spark):
    rows = [(h, list(range(1, 201)) + [0] * 20) for h in range(50)]
    df = spark.createDataFrame(rows, "hadm_id long, token_ids array<int>")
    a = {r.hadm_id: r.token_ids for r in tokens.word_dropout(df, 0.3, seed=7).collect()}
    b = {r.hadm_id: r.token_ids for r in tokens.word_dropout(df.repartition(7), 0.3, seed=7).collect()}
    assert a == b
    masked = sum(1 for h, ids in rows for x, y in zip(ids, a[h]) if x != 0 and y == 0)
    n = sum(1 for _, ids in rows for x in ids if x != 0)
    assert abs(masked / n - 0.3) <= 0.01 + 3 * (0.3 * 0.7 / n) ** 0.5
    assert all(y == 0 for h, ids in rows for x, y in zip(ids, a[h]) if x == 0)
    assert all(y in (0, x) for h, ids in rows for x, y in zip(ids, a[h]))
    same = {r.hadm_id: r.token_ids for r in tokens.word_dropout(df, 0.0).collect()}
    assert same == dict(rows)


def test_mean_embedding_takes_vectors_of_any_width(spark):
    texts = spark.createDataFrame([(1, "a b b unseen"), (2, "")], "hadm_id long, all_notes string")
    for width in (3, 20):
        vocab = spark.createDataFrame([("a", 1, [4.0] * width), ("b", 2, [2.0])], "token string, token_id int, vector array<float>")
        got = {r.hadm_id: r.embedding for r in tokens.mean_embedding(texts, vocab).collect()}
        assert got == {1: [2.0] + [1.0] * (width - 1), 2: [0.0] * width}
