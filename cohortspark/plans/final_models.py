"""The final risk models: boosted trees on notes and tabular features, saved with calibrated versions, and their test on new patients."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import LABELS
from cohortspark.operators import bundle as bundles
from cohortspark.operators import calibration, cohort
from cohortspark.operators import evaluation as ev
from cohortspark.plans import experiments
from cohortspark.plans.events import materialized_feature_table
from cohortspark.session import scratch_dir
from cohortspark.sources.tables import ClinicalTables

MODE, FAMILY = "both", "boosted_trees"


def fit_final_models(splits: DataFrame, folds: int = 3, calibration_folds: int = calibration.CALIBRATION_FOLDS,
                     parallelism: int | None = None) -> bundles.Bundle:
    """Boosted trees for each label, tuned and fitted on the training rows of ``splits``, with calibrated versions unless ``calibration_folds`` is 0."""
    wide, tabular, states = experiments.experiment_designs(splits, folds)
    designs = {(MODE, label): experiments.design_of(wide, MODE, label) for label in LABELS}
    threads = experiments.fit_threads(splits.sparkSession, parallelism)
    fitted = experiments.tuned_models(designs, [(MODE, FAMILY, label) for label in LABELS], folds, threads)

    def calibrate(label: str) -> calibration.CalibratedModel | None:
        train = designs[MODE, label].where(F.col("split") == "train").drop("fold")
        params = fitted[MODE, FAMILY, label].params
        return calibration.fit_calibrated(train, FAMILY, label, params, calibration_folds) if calibration_folds else None

    with ThreadPoolExecutor(max_workers=len(LABELS)) as pool:
        maps = dict(zip(LABELS, pool.map(calibrate, LABELS)))
    return bundles.Bundle(MODE, {
        label: bundles.LabelModel(tabular, states[label], fitted[MODE, FAMILY, label], maps[label]) for label in LABELS})


def train_final_risk_models(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Saves the final models to ``output`` (default: a fresh scratch folder), loads them again and scores every feature row."""
    output = output or scratch_dir(spark, "final-models")
    splits = experiments.prepare_splits(materialized_feature_table(spark, source)).checkpoint()
    bundles.save_bundle(fit_final_models(splits), output)
    scores = bundles.score_bundle(bundles.load_bundle(spark, output), splits)
    truth = splits.select("hadm_id", "split", F.explode(F.create_map(*[
        x for label in LABELS for x in (F.lit(label), F.col(label).cast("int"))])).alias("label", "target"))
    return truth.join(scores, ["label", "hadm_id"]).select("label", "hadm_id", "split", "target", "proba", "calibrated_proba")


def unseen_patients(tables: ClinicalTables) -> DataFrame:
    """Subject ids of the eligible patients that the cohort table doesn't list."""
    eligible = cohort.cohort_first_admissions(tables.admissions, tables.patients).select("subject_id")
    return eligible.join(tables.cohort.select("subject_id"), "subject_id", "left_anti")


def evaluate_unseen_patients(spark: SparkSession, source: str, bundle: str | None = None, output: str | None = None) -> DataFrame:
    """How well the saved final models predict the outcomes of eligible patients outside the cohort table.

    ``bundle`` is the folder of the saved models; without one, they are trained
    and saved first.  Each patient's probabilities are kept in ``output``
    (default: a fresh scratch folder).
    """
    if not bundle:
        bundle = scratch_dir(spark, "final-models")
        splits = experiments.prepare_splits(materialized_feature_table(spark, source)).checkpoint()
        bundles.save_bundle(fit_final_models(splits, calibration_folds=0), bundle)
    output = output or scratch_dir(spark, "unseen-patients")
    tables = ClinicalTables(spark, source)
    experiments.score_patients(spark, source, bundle, unseen_patients(tables)).write.parquet(output)
    scores = spark.read.parquet(output)

    truth = cohort.outcome_labels(tables.admissions, tables.patients)
    pairs = [F.struct(F.lit(label).alias("outcome"), F.col(label).cast("int").alias("label"), F.col(proba).alias("score"))
             for label, proba in experiments.PROBABILITY_COLUMNS.items()]
    rows = truth.join(scores, "subject_id").select(F.inline(F.array(*pairs))).checkpoint()
    rows = rows.withColumn("predicted", (F.col("score") > 0.5).cast("int"))
    metrics = ev.classification_metrics(rows, ["outcome"])
    areas = ev.roc_auc(rows, ["outcome"]).select("outcome", F.col("auc").alias("roc_auc"))
    return metrics.join(areas, "outcome", "left").select(
        F.col("outcome").alias("label"), "n", (F.col("tp") + F.col("fn")).alias("positives"),
        "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "roc_auc")
