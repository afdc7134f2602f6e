import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import evaluation as ev
from cohortspark.operators import sampling
from cohortspark.plans import evaluation as jobs
from cohortspark.plans import evaluation_sql as sql
from tests.support import assert_matches_sql

CASES = [
    (jobs.classification_metrics, sql.CLASSIFICATION_METRICS_SQL),
    (jobs.classification_metrics_by_group, sql.CLASSIFICATION_METRICS_BY_GROUP_SQL),
    (jobs.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    (jobs.roc_curve, sql.ROC_CURVE_SQL),
    (jobs.pr_curve, sql.PR_CURVE_SQL),
    (jobs.roc_auc, sql.ROC_AUC_SQL),
    (jobs.reliability_curve, sql.RELIABILITY_CURVE_SQL),
    (jobs.probability_histogram, sql.PROBABILITY_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_evaluation_jobs_match_reference_sql(spark, request, folder, job, query):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, query)


def scored_df(spark, labels, scores):
    rows = [(i, int(y), float(s), int(s >= 0.5)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "hadm_id bigint, label int, score double, predicted int")


def test_worked_metrics(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 0)], "label int, predicted int")
    r = ev.classification_metrics(df).first()
    assert (r.accuracy, r.precision, r.recall) == (0.8, 1.0, 0.5)
    assert abs(r.f1 - 2 / 3) < 1e-12


def test_worked_auc_and_curve(spark):
    df = scored_df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert ev.roc_auc(df).first().auc == 0.75
    curve = ev.interpolated_curves(df).where("curve = 'roc'").orderBy("i").collect()
    ys = {round(r.x, 6): r.y for r in curve}
    assert ys[0.0] == 0.5 and ys[1.0] == 1.0


def numpy_interp_last_wins(xs, ys, grid):
    out = []
    for g in grid:
        left = [k for k, x in enumerate(xs) if x <= g]
        right = [k for k, x in enumerate(xs) if x > g]
        if not left:
            out.append(ys[right[0]])
        elif not right:
            out.append(ys[left[-1]])
        else:
            lk, rk = left[-1], right[0]
            if xs[lk] == g:
                out.append(ys[lk])
            else:
                out.append(ys[lk] + (ys[rk] - ys[lk]) * (g - xs[lk]) / (xs[rk] - xs[lk]))
    return out


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_interpolation_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    n = 300
    labels = rng.integers(0, 2, n)
    scores = np.round(rng.random(n), 2)  # many ties
    df = scored_df(spark, labels, scores)
    roc = ev.roc_curve(df).orderBy("point").collect()
    got = {r.i: r.y for r in ev.interpolated_curves(df).where("curve = 'roc'").collect()}
    grid = [i / 99 for i in range(100)]
    exp = numpy_interp_last_wins([r.fpr for r in roc], [r.tpr for r in roc], grid)
    assert all(abs(got[i] - exp[i]) < 1e-9 for i in range(100))
    pr = ev.pr_curve(df).orderBy("point").collect()
    got = {r.i: r.y for r in ev.interpolated_curves(df).where("curve = 'pr'").collect()}
    exp = numpy_interp_last_wins([r.recall for r in pr], [r.precision for r in pr], grid)
    assert all(abs(got[i] - exp[i]) < 1e-9 for i in range(100))


def test_auc_equals_rank_probability(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 400)
    scores = np.round(rng.random(400), 1)
    auc = ev.roc_auc(scored_df(spark, labels, scores)).first().auc
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert abs(auc - wins / (len(pos) * len(neg))) < 1e-12


def test_split_is_exact_and_repeatable(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "hadm_id")
    a = sampling.train_test_split(df, "hadm_id")
    assert a.where("split = 'test'").count() == math.ceil(0.2 * 1000)
    b = sampling.train_test_split(df.repartition(7).orderBy(F.desc("hadm_id")), "hadm_id")
    assert sorted(a.where("split='test'").select("hadm_id").collect()) == sorted(
        b.where("split='test'").select("hadm_id").collect())


def test_folds_balanced_within_class(spark):
    df = spark.range(0, 503).select(F.col("id").alias("hadm_id"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    folds = sampling.stratified_folds(df, "y", 5).groupBy("y", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in folds if r.y == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_shuffle_is_a_permutation(spark):
    df = spark.range(0, 777).withColumnRenamed("id", "hadm_id")
    pos = sorted(r.position for r in sampling.seeded_shuffle(df, seed=3).collect())
    assert pos == list(range(777))
    other = {r.hadm_id: r.position for r in sampling.seeded_shuffle(df, seed=4).collect()}
    same = {r.hadm_id: r.position for r in sampling.seeded_shuffle(df.repartition(5), seed=3).collect()}
    assert same != other and sorted(same.values()) == list(range(777))


def test_bootstrap_draw_counts(spark):
    df = spark.range(0, 200).withColumnRenamed("id", "hadm_id")
    draws = sampling.bootstrap_resample(df, "hadm_id", replicates=20, fraction=0.2, seed=1)
    rows = draws.collect()
    assert len(rows) == 20 * 40
    assert len({(r.replicate, r.draw) for r in rows}) == 800
    counts = np.bincount([r.hadm_id for r in rows], minlength=200)
    mean, sd = 800 / 200, math.sqrt(800 * (1 / 200) * (199 / 200))
    assert counts.max() <= mean + 3.3 * sd + 1


def test_bands_contain_center(spark, sf001):
    out = jobs.bootstrap_curve_bands(spark, sf001).collect()
    assert len(out) == 200
    for r in out:
        if r.center is not None:
            assert r.lower <= r.center + 1e-12 <= r.upper + 2e-12


def test_bins_exact_at_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.3,), (0.30000000000000004,), (1.0,)], "score double")
    got = [r.b for r in df.select(ev.right_closed_bin(F.col("score")).alias("b")).collect()]
    assert got == [1, 1, 3, 4, 10]
    got = [r.b for r in df.select(ev.left_closed_bin(F.col("score")).alias("b")).collect()]
    assert got == [0, 1, 3, 3, 9]
