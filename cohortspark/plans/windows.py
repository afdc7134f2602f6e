"""How early risk can be predicted: the models of several observation windows side by side."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import LABELS, MODEL_FEATURES
from cohortspark.operators import models
from cohortspark.operators.features import features_by_window
from cohortspark.plans import experiments
from cohortspark.session import scratch_dir
from cohortspark.sources.tables import ClinicalTables

MODE, FAMILY = "both", "boosted_trees"
RESULT_SCHEMA = ("window_hours int, label string, n_test bigint, positives bigint, missing_share double, f1 double, "
                 "roc_auc double, best_params string")


def missing_share(features: DataFrame) -> float | None:
    """Share of NULL cells among the model features of all rows, before imputation."""
    missing = sum(F.col(c).isNull().cast("int") for c in MODEL_FEATURES)
    return features.agg(F.avg(missing / F.lit(len(MODEL_FEATURES)))).first()[0]


def window_results(features: DataFrame, hours: int, folds: int, parallelism: int) -> list[tuple]:
    """Tunes, fits and tests boosted trees for each label on one window's features; a row for each label."""
    splits = experiments.prepare_splits(features).checkpoint()
    wide, _, _ = experiments.experiment_designs(splits, folds)
    designs = {(MODE, label): experiments.design_of(wide, MODE, label) for label in LABELS}
    fitted = experiments.tuned_models(designs, [(MODE, FAMILY, label) for label in LABELS], folds, parallelism)
    missing, found = missing_share(features), []
    for label in LABELS:
        model = fitted[MODE, FAMILY, label]
        m = experiments.test_metrics(model, designs[MODE, label], label)
        found.append((hours, label, m["n_test"], m["positives"], missing, m["f1"], m["roc_auc"], models.setting_text(model.params)))
    return found


def compare_observation_windows(spark: SparkSession, source: str, output: str | None = None, windows: Sequence[int] = (12, 24, 42),
                                parallelism: int | None = None, folds: int = 3) -> DataFrame:
    """Test results of boosted trees that see only the first hours of each eligible first admission.

    All windows have the same patients, labels and split.  The results and the
    chosen settings are kept in ``output`` (default: a fresh scratch folder).
    """
    output = output or scratch_dir(spark, "observation-windows")
    tables = {hours: features.checkpoint() for hours, features in features_by_window(ClinicalTables(spark, source), windows).items()}
    threads = experiments.fit_threads(spark, parallelism)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        found = pool.map(lambda hours: window_results(tables[hours], hours, folds, threads), tables)
        rows = [row for part in found for row in part]
    spark.createDataFrame(rows, RESULT_SCHEMA).coalesce(1).write.parquet(output)
    return spark.read.parquet(output).drop("best_params")
