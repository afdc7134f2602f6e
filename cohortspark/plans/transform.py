"""Feature-transformer jobs on the feature table with the fixed stand-in split.

Training rows are those with hadm_id % 5 != 0 and test rows the rest, so
that fitted state (donors, ranges, vocabulary, selected terms) has an exact
expected value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import MODEL_FEATURES
from cohortspark.operators import attributions, impute, preparation, scale, text
from cohortspark.plans.evaluation import stand_in_split
from cohortspark.plans.events import materialized_feature_table


def split_features(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(all rows with split, training rows, test rows) of the feature table."""
    ft = stand_in_split(materialized_feature_table(spark, source))
    return ft, ft.where(F.col("split") == "train"), ft.where(F.col("split") == "test")


def knn_impute(spark: SparkSession, source: str) -> DataFrame:
    """Missing tabular features filled from the five nearest training rows."""
    ft, train, _ = split_features(spark, source)
    return impute.knn_impute(train, ft, MODEL_FEATURES)


def knn_impute_sampled(spark: SparkSession, source: str, max_donors: int = 50_000) -> DataFrame:
    """Missing tabular features filled from the nearest rows of a bounded sample of training donors."""
    ft, train, _ = split_features(spark, source)
    return impute.knn_impute_sampled(train, ft, MODEL_FEATURES, max_donors=max_donors)


def scaled_features(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    ft, train, _ = split_features(spark, source)
    imputed = impute.knn_impute(train, ft, MODEL_FEATURES)
    train_imp = imputed.join(train.select("hadm_id"), "hadm_id", "left_semi")
    return scale.minmax_scale(train_imp, imputed, MODEL_FEATURES), ft


def minmax_scale(spark: SparkSession, source: str) -> DataFrame:
    """Imputed features scaled to the training range, without clipping."""
    return scaled_features(spark, source)[0]


def note_tfidf(spark: SparkSession, source: str) -> DataFrame:
    """TF-IDF weights of all_notes terms, fitted on training rows and L2-normalised per row."""
    ft, train, _ = split_features(spark, source)
    train = preparation.fill_missing_text(train)
    return text.tfidf(train, ft)[0]


def chi2_term_selection(spark: SparkSession, source: str, label: str = "mort_target") -> DataFrame:
    """Chi-squared score of every training term against a label; the 400 best are selected."""
    _, train, _ = split_features(spark, source)
    return preparation.fit_text(train, label)[1]


def design_matrix(spark: SparkSession, source: str, label: str = "mort_target") -> DataFrame:
    """Model input vectors of every row in tabular, text and combined mode."""
    ft, train, _ = split_features(spark, source)
    tab = preparation.fit_tabular(train)
    txt, _ = preparation.fit_text(train, label)
    tabular = preparation.design_vectors("tabular", ft, tab, None).withColumnRenamed("features", "tabular")
    words = preparation.design_vectors("text", ft, None, txt).withColumnRenamed("features", "text")
    modes = {"tabular": F.col("tabular"), "text": F.col("text"), "both": F.concat("text", "tabular")}
    rows = F.array(*[F.struct(F.lit(m).alias("mode"), modes[m].alias("features")) for m in preparation.MODES])
    return words.join(tabular, "hadm_id").select("hadm_id", F.inline(rows)).select("mode", "hadm_id", "features")


def _stand_in_linear(spark: SparkSession, source: str) -> DataFrame:
    scaled, ft = scaled_features(spark, source)
    test = scaled.join(ft.where(F.col("split") == "test").select("hadm_id"), "hadm_id", "left_semi")
    weights = {c: (j + 1) / len(MODEL_FEATURES) for j, c in enumerate(MODEL_FEATURES)}
    return attributions.linear_attributions(test, weights, test)


def linear_attributions(spark: SparkSession, source: str) -> DataFrame:
    """Per test row and feature: a fixed linear model's log-odds contribution against the test mean."""
    return _stand_in_linear(spark, source)


def rank_attributions(spark: SparkSession, source: str) -> DataFrame:
    """The twenty features with the largest mean absolute attribution."""
    return attributions.rank_attributions(_stand_in_linear(spark, source), MODEL_FEATURES, 20)
