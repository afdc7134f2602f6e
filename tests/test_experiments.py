import tempfile

import pytest
from pyspark.sql import functions as F

from cohortspark.config import LABELS
from cohortspark.operators import bundle as bundles
from cohortspark.operators import models, preparation
from cohortspark.plans import experiments, final_models
from cohortspark.plans.events import materialized_feature_table
from cohortspark.sources.tables import ClinicalTables


@pytest.fixture(scope="module")
def fitted_bundle(spark, sf001):
    """A 'both'-mode bundle with one untuned logistic model per label, and its split rows."""
    splits = experiments.prepare_splits(materialized_feature_table(spark, sf001))
    parts = {}
    for label in LABELS:
        tab, txt = experiments.fit_preprocessing(splits, "both", label)
        train = splits.where(F.col("split") == "train")
        rows = experiments.design_rows(train, "both", tab, txt)
        parts[label] = bundles.LabelModel(tab, txt, models.fit(rows, "logistic", label))
    return bundles.Bundle("both", parts), splits


def test_saved_bundle_scores_identically_after_reload(spark, sf001, fitted_bundle):
    bundle, splits = fitted_bundle
    path = tempfile.mkdtemp(prefix="bundle-")
    bundles.save_bundle(bundle, f"{path}/saved")
    loaded = bundles.load_bundle(spark.newSession(), f"{path}/saved")
    assert loaded.mode == "both" and set(loaded.parts) == set(LABELS)
    before = {(r.label, r.hadm_id): r.proba for r in bundles.score_bundle(bundle, splits).collect()}
    after = {(r.label, r.hadm_id): r.proba for r in bundles.score_bundle(loaded, splits).collect()}
    assert before and before == after
    assert all(0.0 <= p <= 1.0 for p in before.values())


def test_replayed_preprocessing_reproduces_training_vectors(spark, fitted_bundle):
    bundle, splits = fitted_bundle
    state = bundle.parts["mort_target"]
    train = splits.where(F.col("split") == "train")
    fit_time = {r.hadm_id: r.features for r in
                experiments.design_rows(train, "both", state.tabular, state.text).collect()}
    replay = {r.hadm_id: list(r.features) for r in
              preparation.design_vectors("both", train, state.tabular, state.text).collect()}
    assert set(fit_time) == set(replay)
    for key, vec in fit_time.items():
        assert list(vec) == pytest.approx(replay[key], abs=1e-12)


def test_a_row_is_preprocessed_the_same_alone(spark, fitted_bundle):
    bundle, splits = fitted_bundle
    state = bundle.parts["readmission_target"]
    everything = {r.hadm_id: list(r.features) for r in
                  preparation.design_vectors("both", splits, state.tabular, state.text).collect()}
    one = splits.orderBy("hadm_id").limit(1)
    (alone,) = preparation.design_vectors("both", one, state.tabular, state.text).collect()
    assert list(alone.features) == pytest.approx(everything[alone.hadm_id], abs=1e-12)


def test_scoring_requested_ids_keeps_unknown_ids_and_collapses_repeats(spark, sf001, fitted_bundle):
    bundle, splits = fitted_bundle
    path = tempfile.mkdtemp(prefix="bundle-")
    bundles.save_bundle(bundle, path)
    known = [r.subject_id for r in splits.select("subject_id").orderBy("subject_id").limit(3).collect()]
    unknown = -424242  # made up for the test: no patient has this id
    ids = known + [known[0], unknown]
    together = {r.subject_id: r for r in experiments.score_patients(spark, sf001, path, ids).collect()}
    assert set(together) == set(known) | {unknown}
    assert together[unknown].mortality_proba is None
    (alone,) = experiments.score_patients(spark, sf001, path, [known[1]]).collect()
    assert alone == together[known[1]]
    for subject in known:
        for col in ("mortality_proba", "prolonged_LOS_proba", "readmission_proba"):
            assert 0.0 <= getattr(together[subject], col) <= 1.0


def test_experiments_return_every_run_and_save_every_bundle(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "GRIDS", {"logistic": [{"C": 1.0}, {"C": 10.0}], "boosted_trees": [{"max_depth": 2, "column_share": 1.0, "rounds": 10}]})
    path = tempfile.mkdtemp(prefix="bundles-")
    runs = experiments.run_risk_experiments(spark, sf001, path, folds=2).collect()
    wanted = {(m, f, label) for m in preparation.MODES for f in experiments.FAMILIES for label in LABELS}
    assert len(runs) == 18 and {(r.mode, r.model, r.label) for r in runs} == wanted
    for r in runs:
        assert all(0.0 <= r[c] <= 1.0 for c in ("accuracy", "precision", "recall", "f1")) and 0 <= r.positives <= r.n_test
        assert r.roc_auc is None or 0.0 <= r.roc_auc <= 1.0
    for mode in preparation.MODES:
        for family in experiments.FAMILIES:
            assert set(bundles.load_bundle(spark, f"{path}/{mode}-{family}").parts) == set(LABELS)


SHORT_GRIDS = {"logistic": [{"C": 1.0}], "boosted_trees": [{"max_depth": 2, "column_share": 1.0, "rounds": 3}]}


def test_every_run_is_explained_beside_its_metrics(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "GRIDS", SHORT_GRIDS)
    path = tempfile.mkdtemp(prefix="explained-")
    found = experiments.explain_risk_experiments(spark, sf001, path, folds=2).toPandas()
    runs = found.sort_values("rank").groupby(["mode", "model", "label"])
    assert len(runs) == 18 and spark.read.parquet(f"{path}/metrics").count() == 18
    for (mode, _, _), run in runs:
        assert run["rank"].tolist() == list(range(1, 21)) and run.importance.is_monotonic_decreasing and (run.importance >= 0).all()
        assert not run.duplicated(["source", "feature"]).any()
        assert mode == "both" or set(run.source) == {mode}


def test_final_models_are_saved_with_calibration_and_judged_on_unseen_patients(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "GRIDS", SHORT_GRIDS)
    splits = experiments.prepare_splits(materialized_feature_table(spark, sf001)).checkpoint()
    bundle, path = final_models.fit_final_models(splits, folds=2, calibration_folds=2), tempfile.mkdtemp(prefix="final-")
    bundles.save_bundle(bundle, path)
    before, after = (
        {(r.label, r.hadm_id): (r.proba, r.calibrated_proba) for r in bundles.score_bundle(b, splits).collect()}
        for b in (bundle, bundles.load_bundle(spark, path))
    )
    assert before == after and len(before) == 3 * splits.count()
    assert all(0.0 <= p <= 1.0 for pair in before.values() for p in pair)

    output = f"{path}/unseen"
    found = {r.label: r for r in final_models.evaluate_unseen_patients(spark, sf001, path, output).collect()}
    listed = {r.subject_id for r in ClinicalTables(spark, sf001).cohort.collect()}
    scored = [r.subject_id for r in spark.read.parquet(output).collect()]
    assert scored and len(set(scored)) == len(scored) and not listed & set(scored)
    assert set(found) == set(LABELS)
    for r in found.values():
        assert r.n == len(scored) == r.tp + r.fp + r.tn + r.fn and r.positives == r.tp + r.fn
