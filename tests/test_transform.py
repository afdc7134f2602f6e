import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.config import MODEL_FEATURES
from cohortspark.operators import impute, preparation, scale, text
from cohortspark.plans import transform as jobs


def brute_force_knn(train_ids, train, rows_ids, rows, k=5):
    width = train.shape[1]
    out = rows.copy()
    means = [np.nanmean(train[:, c]) if np.any(~np.isnan(train[:, c])) else 0.0 for c in range(width)]
    for r in range(len(rows)):
        for c in np.nonzero(np.isnan(rows[r]))[0]:
            cands = []
            for t in range(len(train)):
                if train_ids[t] == rows_ids[r] or np.isnan(train[t, c]):
                    continue
                both = ~np.isnan(rows[r]) & ~np.isnan(train[t])
                m = both.sum()
                if m == 0:
                    continue
                d2 = width / m * np.sum((rows[r, both] - train[t, both]) ** 2)
                cands.append((d2, train_ids[t], train[t, c]))
            cands.sort()
            out[r, c] = np.mean([v for _, _, v in cands[:k]]) if cands else means[c]
    return out


@pytest.mark.parametrize("chunk_rows", [1000, 7])
def test_knn_matches_brute_force(spark, chunk_rows):
    rng = np.random.default_rng(3)
    n, width = 60, 6
    x = np.round(rng.normal(size=(n, width)), 1)
    x[rng.random(size=x.shape) < 0.3] = np.nan
    x[5] = x[6]  # repeated row: equal distances must break ties by key
    x[7, :] = np.nan  # a row with nothing shares no column: only means can fill it
    ids = np.arange(100, 100 + n)
    cols = [f"c{i}" for i in range(width)]
    rows = [(int(i), *[None if np.isnan(v) else float(v) for v in row]) for i, row in zip(ids, x)]
    df = spark.createDataFrame(rows, "hadm_id long, " + ", ".join(f"{c} double" for c in cols))
    train = df.where(F.col("hadm_id") % 3 != 0)
    got = {r.hadm_id: [r[c] for c in cols] for r in impute.knn_impute(train, df, cols, chunk_rows=chunk_rows).collect()}
    tmask = ids % 3 != 0
    exp = brute_force_knn(ids[tmask], x[tmask], ids, x)
    for i, hid in enumerate(ids):
        assert np.allclose(got[int(hid)], exp[i], atol=1e-9), (hid, got[int(hid)], exp[i])


def test_rows_to_impute_come_in_small_blocks():
    assert impute.block_counts(100_000, 40_000, 20_000) == (20, 2)
    assert impute.block_counts(0, 0, 3) == (1, 1)


def test_distances_in_tiles_equal_direct_ones():
    rng = np.random.default_rng(6)
    rows, donors = rng.normal(0, 9, (5, 4)), rng.normal(0, 9, (23, 4))
    for values in (rows, donors):
        values[rng.random(values.shape) < 0.4] = np.nan
    donors[3] = np.nan
    found = impute.nan_euclidean_sq(rows, impute.donor_terms(donors), tile=7)
    assert np.allclose(found, [impute.exact_sq(row, donors) for row in rows]) and np.isinf(found[:, 3]).all()


def test_nearest_donors_are_searched_once_for_all_columns(monkeypatch):
    rng = np.random.default_rng(8)
    donors, rows = (np.round(rng.normal(50, 20, (n, 12)), -1) for n in (900, 200))
    for values in (donors, rows):
        values[rng.random(values.shape) < 0.3] = np.nan
    donors[:, 3] = np.where(np.arange(900) % 150 == 0, donors[:, 3], np.nan)  # hardly any donor has this column
    ids, key, searched = np.arange(900) * 2, ["qid", "col", "d2", "donor"], []
    full = impute.nearest_with_value
    monkeypatch.setattr(impute, "nearest_with_value", lambda *a: searched.append(len(a[4])) or full(*a))
    found = impute.local_candidates(np.arange(200) * 2, rows, ids, donors, 5).sort_values(key).reset_index(drop=True)
    assert sum(searched) < np.isnan(rows).sum() / 3
    every = impute.local_candidates(np.arange(200) * 2, rows, ids, donors, 5, near=900).sort_values(key).reset_index(drop=True)
    assert found.equals(every)


def test_one_neighbour_search_fits_and_applies_the_tabular_preprocessing(spark):
    values = np.random.default_rng(2).normal(50, 20, (40, 54)).round()
    rows = [(i, *(None if v < 35 else float(v) for v in row)) for i, row in enumerate(values)]
    rows = spark.createDataFrame(rows, "hadm_id long, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)).coalesce(1)
    train = rows.where("hadm_id % 5 != 0")
    state, scaled = preparation.fit_apply_tabular(train, rows)
    apart = preparation.fit_tabular(train)
    assert (state.means, state.ranges, state.cols) == (apart.means, apart.ranges, apart.cols)
    assert sorted(map(tuple, scaled.collect())) == sorted(map(tuple, preparation.apply_tabular(apart, rows).collect()))


def test_minmax_worked_example(spark):
    train = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, 3.0), (3, 6.0, 3.0)], "hadm_id long, a double, b double")
    df = spark.createDataFrame([(9, 8.0, 3.0)], "hadm_id long, a double, b double")
    r = scale.minmax_scale(train, df, ["a", "b"]).first()
    assert (r.a, r.b) == (1.5, 0.0)


def test_tfidf_worked_example(spark):
    docs = spark.createDataFrame([(1, "aa bb", 1), (2, "aa cc cc", 0)], "hadm_id long, all_notes string, y int")
    w, _ = text.tfidf(docs, docs)
    got = {(r.hadm_id, r.term): round(r.weight, 6) for r in w.collect()}
    assert got == {(1, "aa"): 0.579739, (1, "bb"): 0.814802, (2, "aa"): 0.335176, (2, "cc"): 0.942156}
    chi = {r.term: round(r.chi2, 6) for r in text.chi2_scores(w, docs, "y").collect()}
    assert chi == {"aa": 0.065373, "bb": 0.814802, "cc": 0.942156}


def test_tokens_keep_accents_and_drop_single_letters(spark):
    df = spark.createDataFrame([(1, "Café  x, naïve\tÉTÉ 42 a_b")], "hadm_id long, all_notes string")
    got = sorted(r.term for r in text.term_counts(df, "all_notes").collect())
    assert got == ["42", "a_b", "café", "naïve", "été"]


def test_chi2_ties_prefer_later_term(spark):
    w = spark.createDataFrame([(1, "a", 1.0), (1, "b", 1.0), (2, "c", 0.5)], "hadm_id long, term string, weight double")
    y = spark.createDataFrame([(1, 1), (2, 0)], "hadm_id long, y int")
    sel = {r.term: r.selected for r in text.chi2_scores(w, y, "y", k=1).collect()}
    assert sel == {"a": 0, "b": 1, "c": 0}


def test_linear_attributions_add_up(spark, sf001):
    attr = jobs.linear_attributions(spark, sf001)
    scaled, _ = jobs.scaled_features(spark, sf001)
    test_ids = {r.hadm_id for r in attr.select("hadm_id").distinct().collect()}
    rows = {r.hadm_id: r for r in scaled.collect() if r.hadm_id in test_ids}
    w = {c: (j + 1) / 54 for j, c in enumerate(MODEL_FEATURES)}
    margins = {h: sum(w[c] * r[c] for c in MODEL_FEATURES) for h, r in rows.items()}
    mean_margin = sum(margins.values()) / len(margins)
    sums = Counter()
    for r in attr.collect():
        sums[r.hadm_id] += r.attribution
    for h in test_ids:
        assert math.isclose(sums[h], margins[h] - mean_margin, abs_tol=1e-9)
    ranks = jobs.rank_attributions(spark, sf001).collect()
    assert [r.rank for r in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
    assert all(a.importance >= b.importance for a, b in zip(ranks, ranks[1:]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_design_matrix_sizes(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = jobs.design_matrix(spark, source).collect()
    by_mode = {}
    for r in rows:
        by_mode.setdefault(r.mode, set()).add(len(r.features))
    assert by_mode["tabular"] == {54}
    (t,) = by_mode["text"]
    assert by_mode["both"] == {t + 54} and t <= 400
