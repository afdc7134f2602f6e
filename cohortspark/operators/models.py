"""Classifiers fitted and applied with Spark MLlib on design-matrix rows.

Rows carry ``features`` (array<double>) and a 0/1 label.  Fitting is
distributed by MLlib (L-BFGS for logistic regression, histogram-based tree
learning for the ensembles); class weighting goes through ``weightCol`` so no
rows are duplicated or dropped to rebalance classes.
"""

from __future__ import annotations

import operator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAMILIES = ("logistic", "boosted_trees", "random_forest")

# Parameter grids searched per model family.
LOGISTIC_GRID = [{"C": c} for c in (0.1, 1.0, 10.0, 100.0)]
BOOSTED_GRID = [{"max_depth": d, "column_share": s} for d in (3, 5) for s in (0.6, 1.0)]
FOREST_GRID = [{"trees": t, "min_split": m} for t in (50, 100, 150) for m in (2, 4)]

DEFAULT_PARAMS = {
    "logistic": {"C": 1.0},
    "boosted_trees": {"max_depth": 3, "column_share": 1.0},
    "random_forest": {"trees": 100, "min_split": 2, "max_depth": 30},
}
GRIDS = {"logistic": LOGISTIC_GRID, "boosted_trees": BOOSTED_GRID, "random_forest": FOREST_GRID}

SEED = 42
BOOSTING_ROUNDS = 100
LEARNING_RATE = 0.3
ROWS_PER_TASK = 20_000


@dataclass
class FittedModel:
    """A fitted MLlib model with the label it predicts and how it was fitted."""

    family: str
    label: str
    params: dict
    model: object = field(repr=False)


def few_partitions(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and read back in partitions of about ``ROWS_PER_TASK`` rows.

    Every step of a fit runs a task for each partition, and each task reports to the driver.
    """
    rows = rows.checkpoint()
    return rows.coalesce(1 + rows.count() // ROWS_PER_TASK)


def with_folds(train: DataFrame, folds: DataFrame, key: str = "hadm_id") -> DataFrame:
    """Training rows with their ``fold``, in few partitions for the many fits that read them.

    The outer join lets Spark broadcast only the folds, never the wide training rows.
    """
    return few_partitions(train.join(folds.select(key, "fold"), key, "left"))


def as_training_rows(df: DataFrame, label: str) -> DataFrame:
    """Rows with a dense ``vector`` of the features and an int ``label``."""
    return df.select(
        "*",
        array_to_vector("features").alias("vector"),
    ).withColumn("label", F.col(label).cast("double"))


def class_counts(train: DataFrame, label: str = "label") -> tuple[int, int]:
    """(negatives, positives) of the training rows, one aggregate."""
    row = train.agg(
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
    ).first()
    return int(row["neg"]), int(row["pos"])


def balanced_weight(neg: int, pos: int, label: str = "label") -> F.Column:
    """Balanced class weight n / (2 n_class) of each row."""
    n = neg + pos
    w_pos = n / (2.0 * pos) if pos else 1.0
    w_neg = n / (2.0 * neg) if neg else 1.0
    return F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg))


def positive_upweight(neg: int, pos: int, label: str = "label") -> F.Column:
    """Weight positives by the negative-to-positive ratio, negatives by one."""
    ratio = neg / pos if pos else 1.0
    return F.when(F.col(label) == 1, F.lit(ratio)).otherwise(F.lit(1.0))


def fit(train: DataFrame, family: str, label: str, params: dict | None = None) -> FittedModel:
    """Fit one family on training rows (``features`` plus the label column)."""
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {FAMILIES}")
    params = {**DEFAULT_PARAMS[family], **(params or {})}
    rows = as_training_rows(train, label)
    neg, pos = class_counts(rows)
    if family == "logistic":
        # Weighted log-loss summed over rows plus |w|^2 / (2C): MLlib averages the
        # loss over the total weight, which for balanced weights is the row count,
        # so the equivalent regParam is 1 / (C * n).
        n = neg + pos
        est = LogisticRegression(
            featuresCol="vector", labelCol="label", weightCol="weight",
            regParam=1.0 / (params["C"] * max(n, 1)), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=3000, tol=1e-6,
        )
        weight = balanced_weight(neg, pos)
    elif family == "boosted_trees":
        est = GBTClassifier(
            featuresCol="vector", labelCol="label", weightCol="weight",
            maxIter=params.get("rounds", BOOSTING_ROUNDS), stepSize=LEARNING_RATE, maxDepth=params["max_depth"],
            featureSubsetStrategy="all" if params["column_share"] >= 1.0 else str(params["column_share"]),
            seed=SEED,
        )
        weight = positive_upweight(neg, pos)
    else:
        est = RandomForestClassifier(
            featuresCol="vector", labelCol="label", weightCol="weight",
            numTrees=params["trees"], minInstancesPerNode=max(1, params["min_split"] // 2),
            maxDepth=params["max_depth"], featureSubsetStrategy="sqrt", seed=SEED,
        )
        weight = balanced_weight(neg, pos)
    model = est.fit(rows.withColumn("weight", weight))
    return FittedModel(family, label, params, model)


def as_vector(fitted: FittedModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model input column ``vector`` built from ``features``."""
    return rows.withColumn("vector", array_to_vector("features"))


def class_one(probability: str = "probability") -> F.Column:
    """Class-1 entry of a probability vector column."""
    # A model that saw only class 0 has a one-element probability vector.
    return F.coalesce(F.get(vector_to_array(probability), 1), F.lit(0.0))


def predict(fitted: FittedModel, rows: DataFrame, keep: tuple[str, ...] = ("hadm_id",)) -> DataFrame:
    """Class-1 probability and predicted class of each row; rows are scored independently."""
    scored = fitted.model.transform(as_vector(fitted, rows.select(*dict.fromkeys((*keep, "features")))))
    proba = class_one()
    return scored.select(
        *keep,
        proba.alias("proba"),
        F.when(proba > F.lit(1.0) - proba, 1).otherwise(0).cast("int").alias("predicted"),
    )


def accuracy(scored: DataFrame, label: str = "label") -> DataFrame:
    return scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("metric"))


def positive_f1(scored: DataFrame, label: str = "label") -> DataFrame:
    tp = F.sum(((F.col("predicted") == 1) & (F.col(label) == 1)).cast("double"))
    fp = F.sum(((F.col("predicted") == 1) & (F.col(label) == 0)).cast("double"))
    fn = F.sum(((F.col("predicted") == 0) & (F.col(label) == 1)).cast("double"))
    den = 2 * tp + fp + fn
    return scored.agg(F.when(den > 0, 2 * tp / den).otherwise(F.lit(0.0)).alias("metric"))


def setting_text(params: dict) -> str:
    return ", ".join(f"{k}={v}" for k, v in params.items())


def depth_groups(grid: list[dict]) -> list[list[int]]:
    """The settings of a grid, by number, in groups that differ only in their depth limit, shallow ones first."""
    groups: dict[tuple, list[int]] = {}
    for i in sorted(range(len(grid)), key=lambda i: grid[i].get("max_depth", 0)):
        groups.setdefault(tuple(sorted((k, v) for k, v in grid[i].items() if k != "max_depth")), []).append(i)
    return list(groups.values())


def fold_metrics(rows: DataFrame, family: str, label: str, grid: list[dict], group: list[int], fold: int,
                 fold_col: str = "fold") -> dict[tuple[int, int], float]:
    """(setting, fold) -> metric on one fold of models fitted on the other folds of ``rows``, for a group of settings.

    Accuracy for logistic regression, positive-class F1 for tree ensembles.
    Boosted trees that stay below their depth limit are the same under a
    deeper one and not fitted again.  Without both classes their first tree
    decides every prediction, so no more are grown.
    """
    metric = accuracy if family == "logistic" else positive_f1
    train, held = rows.where(F.col(fold_col) != fold), rows.where(F.col(fold_col) == fold)
    constant = {"rounds": 1} if family == "boosted_trees" and 0 in class_counts(train, label) else {}
    scores, reached = {}, True
    for setting in group:
        if reached:
            fitted = fit(train, family, label, grid[setting] | constant)
            score = metric(predict(fitted, held, keep=(label,)), label).first()["metric"] or 0.0
            reached = family != "boosted_trees" or any(t.depth >= fitted.params["max_depth"] for t in fitted.model.trees)
        scores[setting, fold] = score
    return scores


def best_setting(grid: list[dict], scores: dict[tuple[int, int], float]) -> tuple[list[dict], int]:
    """Mean fold metric of each grid setting from its (setting, fold) scores, and the best (first on ties)."""
    results = []
    for i, params in enumerate(grid):
        own = [score for (setting, _), score in sorted(scores.items()) if setting == i]
        results.append({"params": params, "mean_metric": float(sum(own) / len(own))})
    return results, max(range(len(results)), key=lambda i: (results[i]["mean_metric"], -i))


def cross_validate(train: DataFrame, folds: DataFrame, family: str, label: str,
                   grid: list[dict], key: str = "hadm_id", parallelism: int = 4) -> tuple[list[dict], int]:
    """Mean fold metric of each grid setting and the index of the best (first on ties).

    ``folds`` maps each training key to its fold.  The (setting, fold) fits
    are independent Spark jobs and run ``parallelism`` at a time, as MLlib's
    CrossValidator does, so small fits do not leave the cluster idle.
    """
    rows = with_folds(train, folds, key)
    tasks = [(group, r["fold"]) for group in depth_groups(grid) for r in folds.select("fold").distinct().collect()]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = pool.map(lambda t: fold_metrics(rows, family, label, grid, *t), tasks)
        return best_setting(grid, reduce(operator.or_, scores))


def fit_perceptron(train: DataFrame, label: str, hidden: tuple[int, ...] = (32,),
                   block_size: int = 384, max_iter: int = 100) -> object:
    """A multilayer perceptron on ``features`` with classes balanced by repeating positives.

    MLlib's perceptron takes no row weights, so each positive row enters the
    fit round(neg / pos) times (at least once); no row is dropped.
    ``block_size`` rows are stacked per gradient block.
    """
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    rows = as_training_rows(train, label)
    neg, pos = class_counts(rows)
    repeat = max(1, round(neg / pos)) if pos else 1
    balanced = rows.withColumn(
        "_copies", F.when(F.col("label") == 1, F.lit(repeat)).otherwise(F.lit(1))
    ).select("*", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))).alias("_copy"))
    width = len(train.select("features").first()["features"])
    est = MultilayerPerceptronClassifier(
        featuresCol="vector", labelCol="label", layers=[width, *hidden, 2],
        blockSize=block_size, maxIter=max_iter, solver="l-bfgs", seed=SEED,
    )
    return est.fit(balanced)
