"""Model bundles: fitted preprocessing plus one classifier per label, saved as one folder.

Layout of a bundle folder::

    manifest/                  one-line JSON text table: mode, labels, parts, scalar state
    donors-<n>/                Parquet: training rows used as k-NN imputation donors
    idf-<n>/                   Parquet: IDF of the training documents (text modes)
    <label>/model/             the MLlib model (its own save format)
    <label>/calibrated/<fold>/ model and isotonic map of each calibration fold, if any

Labels that were fitted on the same donors or IDF share one copy.  Every part
is written and read by Spark, so the folder can live on any shared file system
the cluster uses.  Small scalar state (means, ranges, selected terms, the chosen
parameters) goes into the manifest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import calibration, models, preparation

MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "boosted_trees": GBTClassificationModel,
    "random_forest": RandomForestClassificationModel,
}


@dataclass
class LabelModel:
    """Fitted preprocessing and classifier for one label, with its calibrated version if there is one."""

    tabular: preparation.TabularState | None
    text: preparation.TextState | None
    fitted: models.FittedModel
    calibrated: calibration.CalibratedModel | None = None


@dataclass
class Bundle:
    """One mode's fitted preprocessing and models, by label."""

    mode: str
    parts: dict  # label -> LabelModel


def _part_path(path: str, label: str, part: str) -> str:
    return f"{path.rstrip('/')}/{label}/{part}"


def save_bundle(bundle: Bundle, path: str) -> None:
    """Write every part of ``bundle`` under ``path`` and then its manifest."""
    root, names = path.rstrip("/"), {}

    def shared(table: DataFrame, kind: str) -> str:
        if id(table) not in names:
            names[id(table)] = f"{kind}-{len(names)}"
            table.write.mode("overwrite").parquet(f"{root}/{names[id(table)]}")
        return names[id(table)]

    manifest = {"mode": bundle.mode, "labels": {}}
    for label, part in bundle.parts.items():
        entry = {"family": part.fitted.family, "params": part.fitted.params}
        if part.tabular is not None:
            entry["tabular"] = {"means": part.tabular.means, "ranges": {c: list(v) for c, v in part.tabular.ranges.items()},
                                "cols": list(part.tabular.cols), "k": part.tabular.k, "donors": shared(part.tabular.donors, "donors")}
        if part.text is not None:
            entry["text"] = {"terms": list(part.text.terms), "text_col": part.text.text_col, "idf": shared(part.text.idf, "idf")}
        part.fitted.model.write().overwrite().save(_part_path(path, label, "model"))
        folds = part.calibrated.folds if part.calibrated else []
        for k, (fitted, iso) in enumerate(folds):
            fitted.model.write().overwrite().save(_part_path(path, label, f"calibrated/{k}/model"))
            iso.write().overwrite().save(_part_path(path, label, f"calibrated/{k}/map"))
        entry["calibration_folds"] = len(folds)
        manifest["labels"][label] = entry
    SparkSession.active().createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{root}/manifest")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by :func:`save_bundle`; nothing is refitted."""
    root, tables = path.rstrip("/"), {}

    def shared(name: str) -> DataFrame:
        if name not in tables:
            tables[name] = spark.read.parquet(f"{root}/{name}")
        return tables[name]

    def saved(kind: type, part: str) -> object:
        return kind.read().session(spark).load(_part_path(path, label, part))

    manifest = json.loads(spark.read.text(f"{root}/manifest").first()["value"])
    parts = {}
    for label, entry in manifest["labels"].items():
        tabular = text = calibrated = None
        if "tabular" in entry:
            t = entry["tabular"]
            tabular = preparation.TabularState(shared(t["donors"]), t["means"], {c: tuple(v) for c, v in t["ranges"].items()},
                                               t["cols"], t["k"])
        if "text" in entry:
            text = preparation.TextState(shared(entry["text"]["idf"]), entry["text"]["terms"], entry["text"]["text_col"])

        def fitted(part: str) -> models.FittedModel:
            return models.FittedModel(entry["family"], label, entry["params"], saved(MODEL_CLASSES[entry["family"]], part))

        if entry["calibration_folds"]:
            calibrated = calibration.CalibratedModel([
                (fitted(f"calibrated/{k}/model"), saved(IsotonicRegressionModel, f"calibrated/{k}/map"))
                for k in range(entry["calibration_folds"])])
        parts[label] = LabelModel(tabular, text, fitted("model"), calibrated)
    return Bundle(manifest["mode"], parts)


def score_bundle(bundle: Bundle, rows: DataFrame, key: str = "hadm_id") -> DataFrame:
    """(label, key, proba, calibrated_proba): every label's class-1 probabilities of each row after its preprocessing.

    Labels that share their donors share the imputed and scaled features.
    ``calibrated_proba`` is NULL for labels without a calibrated model.
    """
    out, scaled = None, {}
    for label, part in bundle.parts.items():
        tab = part.tabular
        if tab is not None and id(tab.donors) not in scaled:
            scaled[id(tab.donors)] = preparation.tabular_vectors(tab, rows, key).checkpoint()
        vectors = preparation.design_vectors(bundle.mode, rows, tab, part.text, key, scaled.get(tab and id(tab.donors))).checkpoint()
        scored = models.predict(part.fitted, vectors, keep=(key, "features"))
        if part.calibrated:
            scored = calibration.predict_calibrated(part.calibrated, scored, keep=(key, "proba"))
        else:
            scored = scored.withColumn("calibrated_proba", F.lit(None).cast("double"))
        scored = scored.select(F.lit(label).alias("label"), key, "proba", "calibrated_proba")
        out = scored if out is None else out.unionByName(scored)
    return out
