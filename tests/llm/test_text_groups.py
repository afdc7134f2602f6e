"""Near duplicates, benchmark passages and word hashing against plain Python on small rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm import components, decontamination, shingle_join, word_arrays

from .rows import documents, edited, prose


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def odd_corpus():
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.choice([3, 5, 9, 40, 120, 400])), "s") for i in range(100, 180)]
    passage = prose(rng, 50)
    rows += [(i, prose(rng, 20) + " " + passage + " " + prose(rng, 20), "s") for i in range(200, 240)]
    for base, first in ((prose(rng, 100), 300), (prose(rng, 600), 400)):
        rows += [(first + k, edited(rng, base, k // 2), "s") for k in range(40)]
    rows += [(500, None, "s"), (501, "", None), (502, " \n\t", "s"), (503, "One", "s"), (504, "oNE", "s"), (505, "a b c d", "s")]
    rows += [(300, rows[-46][1], "s"), (506, rows[0][1], "s"), (506, rows[0][1], "s"), (507, "w" * 300_000 + " a b c d e", "s")]
    return rows


def groups_by_force(rows, percent=75):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = defaultdict(lambda: 1 << 60)
    for row, x in zip(rows, label):
        least[x] = min(least[x], row[0])
    return sorted((row[0], len(s), least[x]) for row, s, x in zip(rows, sets, label))


def test_near_duplicates_match_brute_force(spark):
    rows = odd_corpus()
    found = shingle_join.near_duplicates(documents(spark, rows))
    assert sorted(map(tuple, found.collect())) == groups_by_force(rows)


def test_blocks_and_large_groups_find_the_same_links():
    rng = random.Random(9)
    base = prose(rng, 80)
    texts = pa.array(sorted({edited(rng, base, k % 12) for k in range(150)}))
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    table = pa.Table.from_batches(shingle_join.shingles_of([batch]))
    linked = shingle_join.links(75)(table).to_pandas()
    sets = {c: set(np.frombuffer(s, np.uint64)) for c, s in zip(*(table[x].to_pylist() for x in ("class", "shingles")))}
    tied = {frozenset((a, b)) for a, b in zip(linked.a, linked.b)}
    parent = {c: c for c in sets}
    for pairs in (tied, [(a, b) for a in sets for b in sets if a < b and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]):
        for a, b in map(tuple, pairs):
            old, new = parent[a], parent[b]
            parent = {k: new if v == old else v for k, v in parent.items()}
        groups = sorted(sorted(k for k, v in parent.items() if v == root) for root in set(parent.values()))
        if pairs is tied:
            first = groups
    assert groups == first


def test_long_texts_at_the_limit_are_linked():
    for m in range(40_001, 40_009):  # 3m common shingles of 4m in all are 75 percent
        sets = [np.arange(3 * m + m // 3), np.r_[np.arange(3 * m), np.arange(4 * m, 5 * m - m // 3)]]
        for extra, linked in ((0, 1), (1, 0)):
            packed = [sets[0].astype(np.uint64).tobytes(), np.r_[sets[1], np.arange(6 * m, 6 * m + extra)].astype(np.uint64).tobytes()]
            found = shingle_join.links(75)(pa.table({"class": [1, 2], "shingles": pa.array(packed, pa.binary())}))
            assert found.num_rows == linked


def test_one_of_each_keeps_columns_and_single_texts(spark):
    docs = documents(spark, odd_corpus())
    kept = shingle_join.one_of_each(docs)
    want = {c for _, _, c in groups_by_force(odd_corpus())}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_frequent_shingles_are_counted_over_all_documents(spark):
    rng = random.Random(21)
    shared = {40: prose(rng, 12), 16: prose(rng, 9), 12: prose(rng, 9)}
    rows = [(1000 * n + k, f"{prose(rng, 30)} {passage} {prose(rng, 30)}", "s") for n, passage in shared.items() for k in range(n)]
    docs, parts = documents(spark, rows + [(k, prose(rng, 60), "s") for k in range(400)]).repartition(7), 3

    def expected(*times):
        found = {}
        for n in times:
            data = shared[n].encode()
            shingles, _ = shingle_join.shingle_sets(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
            found |= dict.fromkeys(shingle_join.count_keys(shingles, parts).tolist(), int(8 * np.log2(n)))
        return found

    keys, counts = shingle_join.frequent_shingles(docs, parts)
    assert (np.diff(keys.astype(np.int64)) > 0).all()
    assert dict(zip(keys.tolist(), counts.tolist())) == expected(40, 16)  # passages of up to 12 documents are paired one by one
    keys, counts = shingle_join.frequent_shingles(docs, parts, most=10)
    assert dict(zip(keys.tolist(), counts.tolist())) == expected(40)


def test_copies_dealt_by_several_tasks_count_once():
    rng = random.Random(9)
    passage = prose(rng, 8)
    texts = pa.record_batch([pa.array([f"{passage} {prose(rng, 3)}" for _ in range(4)])], ["text"])
    none = np.zeros(0, np.uint64)
    dealt = list(shingle_join.sketches(1, 1, none, none.astype(np.uint8))(iter([texts])))
    once, often = (shingle_join.sharing(shingle_join.PAIRED)(pa.Table.from_batches(dealt * times)) for times in (1, 6))
    assert once.num_rows and all(once["paired"].to_pylist())
    assert often.equals(once)


def test_near_duplicates_refuse_lower_similarity(spark):
    with pytest.raises(ValueError):
        shingle_join.near_duplicates(documents(spark, []), percent=50)


def test_connected_components(spark):
    edges = [(k + 1, k) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (129, 5)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {7: 7, 5: 5} | {k: 10 for k in range(10, 41)} | {k: 5 for k in range(100, 130)}


def test_word_hashes_follow_words_across_slices(monkeypatch):
    rng = random.Random(1)
    texts = [prose(rng, 30), "", None, "É " + "x" * 900, prose(rng, 400), "a", " b", "A"]
    whole = [word_arrays.words(d, o, word_arrays.SPACES) for d, o in word_arrays.slices(pa.array(texts))]
    monkeypatch.setattr(word_arrays, "SLICE_BYTES", 256)
    parts = [word_arrays.words(d, o, word_arrays.SPACES) for d, o in word_arrays.slices(pa.array(texts), 64)]
    assert np.array_equal(np.concatenate([h for h, _ in whole]), np.concatenate([h for h, _ in parts]))
    hashes, sizes = np.concatenate([h for h, _ in parts]), np.concatenate([np.diff(b) for _, b in parts])
    words = [w for t in texts for w in lower(t).split()]
    assert sizes.tolist() == [len(lower(t).split()) for t in texts]
    assert len(set(hashes.tolist())) == len(set(words)) == len(set(zip(words, hashes.tolist())))


def contamination_by_force(docs, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        width = min(10, len(words))
        for k in range(len(words) - width + 1 if words else 0):
            windows[tuple(words[k : k + width])].add(item)
    out = []
    for doc, text, _ in docs:
        words, hit, found = split(text), set(), set()
        for width in range(1, 11):
            for k in range(len(words) - width + 1):
                if tuple(words[k : k + width]) in windows:
                    hit |= set(range(k, k + width))
                    found |= windows[tuple(words[k : k + width])]
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 300])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, pass_bytes):
    rng = random.Random(2)
    items = [(k, prose(rng, 25)) for k in range(8)] + [(20, "Kara, vin-7"), (21, "é"), (22, "!"), (23, None), (None, "uu vv"), (3, prose(rng, 12))]
    docs = [(k, prose(rng, 60), "s") for k in range(30)]
    docs += [(40 + k, prose(rng, 5) + " " + items[k][1].upper() + "! " + items[k][1][30:], "s") for k in range(8)]
    docs += [(60, None, "s"), (61, "", "s"), (62, "kara vin 7 É é uu;vv", "s"), (62, items[0][1] + " " + items[0][1], "s")]
    monkeypatch.setattr(decontamination.benchmark_matches, "__defaults__", (pass_bytes,))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(documents(spark, docs), benchmark)
    want = contamination_by_force(docs, items)
    assert sorted(map(tuple, found.collect())) == want
    kept = decontamination.without_benchmark(documents(spark, docs), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [w[0] for w in want if not w[5]]


def test_longest_matches_are_located(spark):
    item = "k1 k2 k3 k4 k5 k6 k7 k8 k9 k10 k11 k12 k13"
    docs = documents(spark, [(1, f"a b {item} c k2 k3 k4 k5 k6 k7 k8 k9 k10 k11 d", "s")])
    found = decontamination.benchmark_matches(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert sorted(map(tuple, found.first()["matches"])) == [("9", 2, 15, 0), ("9", 16, 26, 1)]
