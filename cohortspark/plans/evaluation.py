"""Evaluation jobs on the feature table.

Until a trained model is supplied, rows are scored by a fixed stand-in so
that every metric has an exact expected value: the label is ``mort_target``
and the score is min(1, age / 100), thresholded at 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import evaluation as ev
from cohortspark.operators import sampling
from cohortspark.operators.cohort import admission_demographics
from cohortspark.plans.events import feature_table, materialized_feature_table
from cohortspark.sources.tables import ClinicalTables


def age_scored(features: DataFrame, label: str = "mort_target") -> DataFrame:
    """Feature rows with label, the age stand-in score and its 0.5-thresholded class."""
    score = F.least(F.lit(1.0), F.col("age").cast("double") / F.lit(100.0))
    return features.select(
        "subject_id", "hadm_id", "gender",
        F.col(label).cast("int").alias("label"),
        score.alias("score"),
        F.when(score >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def stand_in_split(features: DataFrame) -> DataFrame:
    """Adds ``split``: 'test' when hadm_id % 5 = 0, else 'train' (a fixed split for exact tests)."""
    return features.withColumn("split", F.when(F.pmod(F.col("hadm_id"), F.lit(5)) == 0, "test").otherwise("train"))


def _scored(spark: SparkSession, source: str) -> DataFrame:
    return age_scored(feature_table(spark, source))


def classification_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 of thresholded predictions."""
    return ev.classification_metrics(_scored(spark, source))


def classification_metrics_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Classification metrics per ethnicity group and gender."""
    t = ClinicalTables(spark, source)
    groups = admission_demographics(t.admissions, t.patients).select("hadm_id", "ethnicity_group")
    scored = _scored(spark, source).join(groups, "hadm_id")
    m = ev.classification_metrics(scored, by=["ethnicity_group", "gender"])
    return m.select("ethnicity_group", "gender", "n", "accuracy", "precision", "recall", "f1")


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Scored rows by true label and predicted class, all four cells present."""
    return ev.confusion_matrix(_scored(spark, source))


def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """False- and true-positive rates at every distinct score threshold."""
    return ev.roc_curve(_scored(spark, source))


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Area under the ROC curve with class counts."""
    return ev.roc_auc(_scored(spark, source))


def pr_curve(spark: SparkSession, source: str) -> DataFrame:
    """Precision and recall at every distinct score threshold."""
    return ev.pr_curve(_scored(spark, source))


def interpolate_curves(spark: SparkSession, source: str) -> DataFrame:
    """ROC and precision-recall curves interpolated onto 100 shared grid points."""
    return ev.interpolated_curves(_scored(spark, source)).select("curve", "i", "x", "y")


def bootstrap_curve_bands(spark: SparkSession, source: str) -> DataFrame:
    """Full-data curves with bootstrap standard-deviation bands (20 replicates of 20 %)."""
    scored = age_scored(materialized_feature_table(spark, source))
    draws = sampling.bootstrap_resample(scored.select("hadm_id"), "hadm_id")
    return ev.bootstrap_bands(scored, draws)


def reliability_curve(spark: SparkSession, source: str) -> DataFrame:
    """Mean score against positive share in ten right-closed probability bins."""
    return ev.reliability_curve(_scored(spark, source))


def probability_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Ten-bin histograms of three stand-in predicted probabilities."""
    ft = feature_table(spark, source)
    probs = ft.select(
        F.least(F.lit(1.0), F.col("age").cast("double") / F.lit(100.0)).alias("mortality_proba"),
        F.least(F.lit(1.0), F.col("meds_count").cast("double") / F.lit(50.0)).alias("prolonged_LOS_proba"),
        F.lit(0.5).alias("readmission_proba"),
    )
    return ev.probability_histogram(probs, ["mortality_proba", "prolonged_LOS_proba", "readmission_proba"])


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Random, repeatable 80/20 split of the feature rows with an exact test count."""
    return sampling.train_test_split(feature_table(spark, source).select("hadm_id"), "hadm_id").select(
        "hadm_id", "split")


def stratified_folds(spark: SparkSession, source: str, label: str = "mort_target", k: int = 3) -> DataFrame:
    """Class-balanced cross-validation folds of the training rows."""
    train = stand_in_split(feature_table(spark, source)).where(F.col("split") == "train")
    return sampling.stratified_folds(train.select("hadm_id", label), label, k).select("hadm_id", "fold")


def bootstrap_resample(spark: SparkSession, source: str) -> DataFrame:
    """Twenty bootstrap replicates, each 20 % of the test rows drawn with replacement."""
    test = stand_in_split(feature_table(spark, source)).where(F.col("split") == "test")
    return sampling.bootstrap_resample(test.select("hadm_id"), "hadm_id")


def seeded_shuffle(spark: SparkSession, source: str) -> DataFrame:
    """A repeatable random order of the feature rows."""
    return sampling.seeded_shuffle(feature_table(spark, source).select("hadm_id")).select("hadm_id", "position")
