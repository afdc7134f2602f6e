"""Isotonic calibration of classifier scores with Spark MLlib.

Scores are pooled per distinct value first (one aggregate), so the
pool-adjacent-violators fit runs over at most one row per distinct score and
equal scores always share one fitted value.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators import models, sampling

CALIBRATION_FOLDS = 5


def pooled_scores(scored: DataFrame, score: str = "score", label: str = "label",
                  weight: str = "weight") -> DataFrame:
    """(score, label = weighted mean label, weight = total weight) per distinct score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        (F.sum(F.col(label) * F.col(weight)) / F.sum(weight)).alias("label"),
        F.sum(weight).alias("weight"),
    )


def _fit_pooled(pooled: DataFrame) -> IsotonicRegressionModel:
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight",
                              isotonic=True).fit(pooled)


def fit_isotonic(scored: DataFrame, score: str = "score", label: str = "label",
                 weight: str = "weight") -> IsotonicRegressionModel:
    """Weighted least-squares non-decreasing step map from score to label."""
    return _fit_pooled(pooled_scores(scored, score, label, weight))


def isotonic_map(scored: DataFrame, score: str = "score", label: str = "label",
                 weight: str = "weight") -> DataFrame:
    """(score, fitted, weight): the isotonic fit at every distinct score with its total weight."""
    pooled = pooled_scores(scored, score, label, weight)
    return _fit_pooled(pooled).setPredictionCol("fitted").transform(pooled).select("score", "fitted", "weight")


@dataclass
class CalibratedModel:
    """For each fold, the model fitted without it and the isotonic map of its scores."""

    folds: list[tuple[models.FittedModel, IsotonicRegressionModel]]


def fit_calibrated(train: DataFrame, family: str, label: str, params: dict | None = None,
                   k: int = CALIBRATION_FOLDS, key: str = "hadm_id") -> CalibratedModel:
    """For each of k folds: a model fitted on the others and a map from its held-out scores to labels.

    The maps weigh rows by the balanced class weights of all training rows.
    The folds are independent Spark jobs and run side by side.
    """
    folds = sampling.stratified_folds(train.select(key, label), label, k, key=key)
    rows = models.with_folds(train, folds, key)
    neg, pos = models.class_counts(train.select(F.col(label).alias("label")))
    weight = models.balanced_weight(neg, pos)

    def fit_fold(fold: int) -> tuple[models.FittedModel, IsotonicRegressionModel]:
        fitted = models.fit(rows.where(F.col("fold") != fold), family, label, params)
        held = models.predict(fitted, rows.where(F.col("fold") == fold), keep=(label,))
        held = held.select("proba", F.col(label).cast("double").alias("label"))
        return fitted, fit_isotonic(held.withColumn("weight", weight), score="proba")

    with ThreadPoolExecutor(max_workers=k) as pool:
        return CalibratedModel(list(pool.map(fit_fold, range(k))))


def predict_calibrated(model: CalibratedModel, rows: DataFrame, keep: tuple[str, ...] = ("hadm_id",)) -> DataFrame:
    """(*keep, calibrated_proba): the mean over all folds of the map applied to the model's score.

    Every row passes all pairs of model and map in narrow transformations.
    """
    out, calibrated = rows, []
    for f, (fitted, iso) in enumerate(model.folds):
        vec = models.as_vector(fitted, out)
        out = fitted.model.setProbabilityCol(f"_prob{f}").setRawPredictionCol(f"_rawp{f}") \
            .setPredictionCol(f"_pred{f}").transform(vec)
        out = out.withColumn(f"_raw{f}", models.class_one(f"_prob{f}"))
        out = iso.setFeaturesCol(f"_raw{f}").setPredictionCol(f"_cal{f}").transform(out)
        out = out.drop("vector", f"_prob{f}", f"_rawp{f}", f"_pred{f}")
        calibrated.append(F.col(f"_cal{f}"))
    mean = sum(calibrated[1:], calibrated[0]) / F.lit(float(len(calibrated)))
    return out.select(*keep, mean.alias("calibrated_proba"))


def calibrated_cv(train: DataFrame, rows: DataFrame, family: str, label: str,
                  params: dict | None = None, k: int = CALIBRATION_FOLDS,
                  key: str = "hadm_id", keep: tuple[str, ...] = ("hadm_id",)) -> DataFrame:
    """(*keep, proba): calibrated probabilities of ``rows`` from k folds of ``train``."""
    model = fit_calibrated(train, family, label, params, k, key)
    return predict_calibrated(model, rows, keep).withColumnRenamed("calibrated_proba", "proba")
