import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import calibration, models
from cohortspark.plans import models as jobs


def brute_force_isotonic(scores, labels, weights):
    """Pool equal scores, then pool adjacent violators until non-decreasing."""
    pooled = {}
    for s, y, w in zip(scores, labels, weights):
        a, b = pooled.get(s, (0.0, 0.0))
        pooled[s] = (a + y * w, b + w)
    blocks = [[s_, a / b, b, [s_]] for s_, (a, b) in sorted(pooled.items())]
    merged = True
    while merged:
        merged = False
        for i in range(len(blocks) - 1):
            if blocks[i][1] > blocks[i + 1][1] + 1e-15:
                x, y = blocks[i], blocks[i + 1]
                w = x[2] + y[2]
                blocks[i] = [x[0], (x[1] * x[2] + y[1] * y[2]) / w, w, x[3] + y[3]]
                del blocks[i + 1]
                merged = True
                break
    fitted = {s_: b[1] for b in blocks for s_ in b[3]}
    return fitted, {s_: w for s_, (_, w) in pooled.items()}


def test_isotonic_map_matches_pool_adjacent_violators(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(200), 2)
    labels = (rng.random(200) < scores).astype(float)
    labels[:3] = [1.0, 0.0, 1.0]
    scores[:3] = 0.5  # repeated score with mixed labels must pool
    weights = np.where(labels == 1, 2.5, 0.8)
    df = spark.createDataFrame(
        [(float(s), float(y), float(w)) for s, y, w in zip(scores, labels, weights)],
        "score double, label double, weight double")
    got = {r.score: (r.fitted, r.weight) for r in calibration.isotonic_map(df).collect()}
    fitted, total = brute_force_isotonic(scores, labels, weights)
    assert set(got) == set(fitted)
    for s, f in fitted.items():
        assert got[s][0] == pytest.approx(f, abs=1e-9)
        assert got[s][1] == pytest.approx(total[s], abs=1e-9)
    ordered = [got[s][0] for s in sorted(got)]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:]))


def _toy_rows(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    p = 1 / (1 + np.exp(-(2 * x[:, 0] - x[:, 1])))
    y = (rng.random(n) < p).astype(int)
    rows = [(int(i), "test" if i % 5 == 0 else "train", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "hadm_id long, split string, mort_target int, features array<double>")


@pytest.mark.parametrize("family", models.FAMILIES)
def test_fit_laws(spark, family):
    rows = _toy_rows(spark)
    train = rows.where(F.col("split") == "train")
    fitted = models.fit(train, family, "mort_target")
    scored = models.predict(fitted, rows).join(rows.select("hadm_id", "mort_target"), "hadm_id").collect()
    assert len(scored) == 300
    assert all(0.0 <= r.proba <= 1.0 for r in scored)
    assert all(r.predicted == int(r.proba > 1 - r.proba) for r in scored)
    # A row's score does not depend on which other rows are scored with it.
    one = models.predict(fitted, rows.where(F.col("hadm_id") == 10)).first()
    assert one.proba == pytest.approx(next(r.proba for r in scored if r.hadm_id == 10), abs=1e-12)
    # Test rows never affect the fit: changing their labels leaves every score unchanged.
    flipped = rows.withColumn("mort_target", F.when(F.col("split") == "test", 1 - F.col("mort_target"))
                              .otherwise(F.col("mort_target")))
    refit = models.fit(flipped.where(F.col("split") == "train"), family, "mort_target")
    again = {r.hadm_id: r.proba for r in models.predict(refit, rows).collect()}
    assert all(again[r.hadm_id] == pytest.approx(r.proba, abs=1e-9) for r in scored)


def test_logistic_regularisation_is_l2_with_balanced_weights(spark):
    rows = _toy_rows(spark, seed=4)
    train = rows.where(F.col("split") == "train")
    pd_train = train.toPandas()
    x = np.stack(pd_train.features.to_numpy())
    y = pd_train.mort_target.to_numpy().astype(float)
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    fitted = models.fit(train, "logistic", "mort_target", {"C": 1.0})
    beta = np.array(fitted.model.coefficients.toArray())
    b0 = fitted.model.intercept
    # Gradient of sum w * logloss + |beta|^2 / 2 vanishes at the optimum.
    p = 1 / (1 + np.exp(-(x @ beta + b0)))
    grad = x.T @ (w * (p - y)) + beta
    assert np.abs(grad).max() < 1e-2
    assert abs(np.sum(w * (p - y))) < 1e-2


def test_cross_validation_chooses_exactly_one_setting(spark):
    rows = _toy_rows(spark)
    table, refit = jobs.tune(rows, "logistic", "mort_target")
    got = table.collect()
    assert len(got) == len(models.LOGISTIC_GRID)
    assert sum(r.chosen for r in got) == 1
    best = max(r.mean_metric for r in got)
    first_best = next(r for r in got if r.mean_metric == best)
    assert first_best.chosen == 1
    assert all(0.0 <= r.mean_metric <= 1.0 for r in got)
    assert refit.params == models.LOGISTIC_GRID[[r.setting for r in got].index(first_best.setting)]


def test_calibrated_scores_are_monotone_in_raw_scores(spark):
    rows = _toy_rows(spark, n=250, seed=9)
    train = rows.where(F.col("split") == "train")
    out = calibration.calibrated_cv(train, rows, "logistic", "mort_target").collect()
    assert len(out) == 250
    assert all(0.0 <= r.proba <= 1.0 for r in out)
    # With a single linear feature every fold model orders rows the same way.
    lin = spark.createDataFrame([(int(i), [float(i % 50)], int(i % 50 > 25)) for i in range(200)],
                                "hadm_id long, features array<double>, mort_target int")
    cal = {r.hadm_id: r.proba for r in calibration.calibrated_cv(lin, lin, "logistic", "mort_target").collect()}
    by_x = {}
    for i in range(200):
        by_x.setdefault(i % 50, set()).add(round(cal[i], 12))
    values = [by_x[k] for k in sorted(by_x)]
    assert all(len(v) == 1 for v in values)
    flat = [next(iter(v)) for v in values]
    assert all(a <= b + 1e-12 for a, b in zip(flat, flat[1:]))


def test_model_jobs_on_sample_tables(spark, sf001):
    out = jobs.fit_logistic_model(spark, sf001)
    assert out.columns == ["hadm_id", "split", "proba"]
    rows = out.collect()
    assert len({r.hadm_id for r in rows}) == len(rows)
    rel = jobs.calibration_reliability(spark, sf001).collect()
    test_rows = sum(1 for r in rows if r.split == "test")
    for stage in ("raw", "calibrated"):
        assert sum(r.rows for r in rel if r.stage == stage) == test_rows


def test_perceptron_separates_toy_classes_and_scores_in_unit_range(spark):
    rows = _toy_rows(spark, n=400, seed=3)
    model = models.fit_perceptron(rows, "mort_target", hidden=(8,), block_size=64)
    scored = model.transform(models.as_vector(None, rows)).select(
        F.col("mort_target").alias("label"), models.class_one().alias("score"))
    from cohortspark.operators import evaluation as ev
    auc = ev.roc_auc(scored).first()["auc"]
    assert auc > 0.75
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_embedding_classifier_scores_every_row_with_notes(spark, sf001):
    from cohortspark.plans import notes
    from cohortspark.plans.events import materialized_feature_table

    out = notes.fit_embedding_classifier(spark, sf001)
    ft = materialized_feature_table(spark, sf001)
    with_notes = ft.where(F.col("all_notes").isNotNull()).select("hadm_id")
    assert sorted(r.hadm_id for r in out.collect()) == sorted(r.hadm_id for r in with_notes.collect())
    for r in out.collect():
        assert 0.0 <= r.proba <= 1.0
        assert r.predicted == (1 if r.proba >= 0.5 else 0)
        assert r.split == ("test" if r.hadm_id % 5 == 0 else "train")


def test_settings_that_share_a_fit_score_as_if_fitted_alone(spark):
    rows = spark.createDataFrame(
        [(k, [float(k % 7), float(k % 3)], int(k % 7 > 3), k % 2) for k in range(60)], "hadm_id long, features array<double>, y int, fold int")
    grid = [{"max_depth": d, "column_share": s, "rounds": 4} for d in (1, 2, 4) for s in (0.6, 1.0)]
    groups = models.depth_groups(grid)
    assert groups == [[0, 2, 4], [1, 3, 5]]
    for group in groups:
        alone = {key: v for i in group for key, v in models.fold_metrics(rows, "boosted_trees", "y", grid, [i], 1).items()}
        assert models.fold_metrics(rows, "boosted_trees", "y", grid, group, 1) == alone
    one_class = rows.withColumn("y", F.when(F.col("fold") == 1, F.col("y")).otherwise(0))
    assert models.fold_metrics(one_class, "boosted_trees", "y", grid, [0, 2], 1) == {(0, 1): 0.0, (2, 1): 0.0}


def test_fits_read_small_tables_in_one_partition(spark, monkeypatch):
    rows = spark.range(0, 500, 1, 40)
    few = models.few_partitions(rows)
    assert few.rdd.getNumPartitions() == 1
    assert sorted(r.id for r in few.collect()) == list(range(500))
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    assert models.few_partitions(rows).rdd.getNumPartitions() == 6


def test_folds_are_added_without_broadcasting_training_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "few_partitions", lambda rows: rows)
    train = spark.createDataFrame([(i, [float(i)]) for i in range(6)], "hadm_id long, features array<double>")
    folds = spark.range(5_000).selectExpr("id AS hadm_id", "CAST(id % 2 AS int) AS fold")
    rows = models.with_folds(train, folds)
    assert {(r.hadm_id, r.fold) for r in rows.collect()} == {(i, i % 2) for i in range(6)}
    assert "BuildLeft" not in rows._jdf.queryExecution().executedPlan().toString()


def test_calibration_folds_are_fitted_on_few_partitions(spark, monkeypatch):
    fit, partitions = models.fit, []
    monkeypatch.setattr(models, "fit", lambda rows, *args: partitions.append(rows.rdd.getNumPartitions()) or fit(rows, *args))
    rows = _toy_rows(spark).repartition(8)
    assert len(calibration.fit_calibrated(rows, "logistic", "mort_target", k=2).folds) == 2
    assert partitions == [1, 1]
