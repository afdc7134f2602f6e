"""Model jobs: fit, score and tune classifiers on the prepared feature rows.

Preprocessing (imputation, scaling, text selection) is fitted on training
rows only; the fixed split (hadm_id % 5 == 0 is test) keeps test rows out of
every fit.  The prepared rows are checkpointed once because each fit runs
many passes over them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import LABELS, MODEL_FEATURES
from cohortspark.operators import calibration, models, preparation, sampling, shapley
from cohortspark.operators import evaluation as ev
from cohortspark.plans.evaluation import age_scored
from cohortspark.plans.events import feature_table
from cohortspark.plans.transform import split_features


def prepared_rows(spark: SparkSession, source: str, mode: str = "tabular",
                  label: str = "mort_target") -> DataFrame:
    """(hadm_id, split, labels..., features) of every feature row, checkpointed."""
    ft, train, _ = split_features(spark, source)
    tab = preparation.fit_tabular(train) if mode in ("tabular", "both") else None
    txt = preparation.fit_text(train, label)[0] if mode in ("text", "both") else None
    vectors = preparation.design_vectors(mode, ft, tab, txt)
    rows = ft.select("hadm_id", "split", *LABELS).join(vectors, "hadm_id")
    return rows.checkpoint(eager=True)


def _fit_and_score(spark: SparkSession, source: str, family: str, label: str, params: dict | None) -> DataFrame:
    rows = prepared_rows(spark, source, "tabular", label)
    fitted = models.fit(rows.where(F.col("split") == "train"), family, label, params)
    return models.predict(fitted, rows, keep=("hadm_id", "split")).select("hadm_id", "split", "proba")


def fit_logistic_model(spark: SparkSession, source: str, label: str = "mort_target", C: float = 1.0) -> DataFrame:
    """L2-regularised logistic regression with balanced class weights; every row scored."""
    return _fit_and_score(spark, source, "logistic", label, {"C": C})


def fit_boosted_trees(spark: SparkSession, source: str, label: str = "mort_target",
                      max_depth: int = 3, column_share: float = 1.0) -> DataFrame:
    """100 rounds of gradient-boosted trees with positives up-weighted; every row scored."""
    return _fit_and_score(spark, source, "boosted_trees", label,
                          {"max_depth": max_depth, "column_share": column_share})


def fit_random_forest(spark: SparkSession, source: str, label: str = "mort_target",
                      trees: int = 100, min_split: int = 2) -> DataFrame:
    """Class-balanced random forest; every row scored with its class-1 vote share."""
    return _fit_and_score(spark, source, "random_forest", label, {"trees": trees, "min_split": min_split})


def predict_risk(spark: SparkSession, source: str, family: str = "logistic", label: str = "mort_target") -> DataFrame:
    """Apply one fitted label model to the prepared rows: class-1 probability and predicted class."""
    rows = prepared_rows(spark, source, "tabular", label)
    fitted = models.fit(rows.where(F.col("split") == "train"), family, label)
    return models.predict(fitted, rows)


def tune(rows: DataFrame, family: str, label: str, k: int = 3) -> tuple[DataFrame, models.FittedModel]:
    """Grid results (setting, mean_metric, chosen) and the chosen setting refit on all training rows."""
    grid = models.GRIDS[family]
    train = rows.where(F.col("split") == "train")
    folds = sampling.stratified_folds(train.select("hadm_id", label), label, k)
    results, best = models.cross_validate(train, folds, family, label, grid)
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(models.setting_text(r["params"]), r["mean_metric"], int(i == best)) for i, r in enumerate(results)],
        "setting string, mean_metric double, chosen int",
    )
    refit = models.fit(train, family, label, results[best]["params"])
    return table, refit


def tune_model_grid(spark: SparkSession, source: str, family: str = "logistic", label: str = "mort_target") -> DataFrame:
    """Cross-validated grid search for one family; the best setting is refit on all training rows."""
    rows = prepared_rows(spark, source, "tabular", label)
    table, _ = tune(rows, family, label)
    return table


def isotonic_calibration_map(spark: SparkSession, source: str) -> DataFrame:
    """Weighted isotonic fit of mort_target on the age stand-in score, one row per distinct score."""
    scored = age_scored(feature_table(spark, source)).where(F.col("label").isNotNull())
    neg, pos = models.class_counts(scored)
    return calibration.isotonic_map(scored.withColumn("weight", models.balanced_weight(neg, pos)))


def calibrate_isotonic(spark: SparkSession, source: str, family: str = "boosted_trees",
                       label: str = "mort_target") -> DataFrame:
    """Five-fold isotonic calibration of a model family's probabilities; every row scored."""
    rows = prepared_rows(spark, source, "tabular", label)
    return calibration.calibrated_cv(rows.where(F.col("split") == "train"), rows, family, label,
                                     keep=("hadm_id", "split"))


def calibration_reliability(spark: SparkSession, source: str, label: str = "mort_target") -> DataFrame:
    """Reliability bins of test probabilities from boosted trees, raw and after isotonic calibration."""
    rows = prepared_rows(spark, source, "tabular", label)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    raw = models.predict(models.fit(train, "boosted_trees", label), test)
    cal = calibration.calibrated_cv(train, test, "boosted_trees", label)
    labels = test.select("hadm_id", F.col(label).cast("int").alias("label"))
    stages = raw.select("hadm_id", F.lit("raw").alias("stage"), F.col("proba").alias("score")).unionByName(
        cal.select("hadm_id", F.lit("calibrated").alias("stage"), F.col("proba").alias("score")))
    return ev.reliability_curve(stages.join(labels, "hadm_id"), by=("stage",)).select(
        "stage", "bin", "mean_score", "positive_share", "rows")


def tree_attributions(spark: SparkSession, source: str, label: str = "mort_target",
                      background_size: int = 100) -> DataFrame:
    """Interventional Shapley values of a boosted-tree model for every test row and feature.

    The model is fitted on training rows of tabular features; the background
    is a repeatable sample of ``background_size`` training rows.  Values are
    in log-odds and, per row, add up to its log-odds minus ``base_value``.
    """
    rows = prepared_rows(spark, source, "tabular", label)
    train = rows.where(F.col("split") == "train")
    fitted = models.fit(train, "boosted_trees", label)
    background = shapley.background_sample(train, background_size)
    test = rows.where(F.col("split") == "test")
    return shapley.tree_attributions(test, fitted.model, background, MODEL_FEATURES)


def explain_random_forest(spark: SparkSession, source: str, label: str = "mort_target") -> DataFrame:
    """Tune a random forest, refit its best setting and attribute each test row's class-1 probability to the features.

    All test rows are the background: a row's attributions add up to ``proba``
    minus ``base``, the mean probability of the test rows.  The mean F1 of
    every setting goes to the log.
    """
    rows = prepared_rows(spark, source, "tabular", label)
    table, fitted = tune(rows, "random_forest", label)
    for r in table.collect():
        logging.getLogger(__name__).info("%s: mean F1 %.4f%s", r["setting"], r["mean_metric"], " (chosen)" * r["chosen"])
    test = rows.where(F.col("split") == "test")
    scored = models.predict(fitted, test).select("hadm_id", "proba")
    parts = shapley.forest_attributions(test, fitted.model, MODEL_FEATURES)
    base = scored.agg(F.avg("proba").alias("base"))
    return parts.join(scored, "hadm_id").crossJoin(F.broadcast(base)).select("hadm_id", "feature", "attribution", "proba", "base")
