"""Risk-model experiments, saved bundles and scoring of requested patients.

``prepare_splits`` gives the seeded 80/20 split of the feature rows with
missing all_notes filled.  An experiment fits preprocessing on the training
rows of one mode, tunes and refits one model family per label, evaluates it
on test rows and saves the fitted preprocessing and the three models as one
bundle.  Scoring loads a bundle and builds features only for the requested
patients.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.config import LABELS, MODEL_FEATURES
from cohortspark.operators import bundle as bundles
from cohortspark.operators import evaluation as ev
from cohortspark.operators import attributions, grid_search, models, preparation, sampling, shapley, text
from cohortspark.operators.features import build_feature_table
from cohortspark.plans.events import materialized_feature_table
from cohortspark.plans.models import tune
from cohortspark.session import scratch_dir
from cohortspark.sources.tables import ClinicalTables, read_cohort

FAMILIES = ("logistic", "boosted_trees")
PROBABILITY_COLUMNS = {
    "mort_target": "mortality_proba",
    "prolonged_stay_target": "prolonged_LOS_proba",
    "readmission_target": "readmission_proba",
}


def prepare_splits(features: DataFrame, fill_missing_notes: bool = True) -> DataFrame:
    """Feature rows with the seeded 80/20 ``split``; NULL all_notes become 'Unknown' or the row drops."""
    rows = preparation.fill_missing_text(features, ("all_notes",)) if fill_missing_notes else \
        preparation.fill_missing_text(features, ("first_notes", "all_notes"), fill=False)
    split = sampling.train_test_split(rows.select("hadm_id"), "hadm_id").select("hadm_id", "split")
    return rows.join(split, "hadm_id")


def fit_preprocessing(splits: DataFrame, mode: str, label: str) -> tuple:
    """(tabular state, text state) fitted on the training rows for one mode and label."""
    train = splits.where(F.col("split") == "train")
    tab = preparation.fit_tabular(train) if mode in ("tabular", "both") else None
    txt = preparation.fit_text(train, label)[0] if mode in ("text", "both") else None
    return tab, txt


def design_rows(splits: DataFrame, mode: str, tab, txt) -> DataFrame:
    """(hadm_id, split, labels, features) for every split row, checkpointed for the many fits."""
    vectors = preparation.design_vectors(mode, splits, tab, txt)
    return models.few_partitions(splits.select("hadm_id", "split", *LABELS).join(vectors, "hadm_id"))


def test_metrics(fitted: models.FittedModel, rows: DataFrame, label: str) -> dict:
    """Thresholded metrics and ROC AUC of one model on the test rows."""
    test = rows.where(F.col("split") == "test")
    scored = models.predict(fitted, test, keep=(label,)).select(
        F.col(label).cast("int").alias("label"), F.col("proba").alias("score"),
        F.when(F.col("proba") >= 0.5, 1).otherwise(0).alias("predicted"))
    m = ev.classification_metrics(scored).first()
    auc = ev.roc_auc(scored).first()
    return {"accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"],
            "roc_auc": auc["auc"] if auc else None, "n_test": int(m["n"]),
            "positives": int(auc["positives"]) if auc else 0}


def label_run(rows: DataFrame, mode: str, family: str, label: str) -> tuple[models.FittedModel, tuple]:
    """Tune and refit ``family`` on the training rows of one design, then evaluate it on test rows."""
    table, fitted = tune(rows, family, label)
    best = table.where(F.col("chosen") == 1).first()["setting"]
    m = test_metrics(fitted, rows, label)
    return fitted, (mode, family, label, best, m["accuracy"], m["precision"], m["recall"], m["f1"],
                    m["roc_auc"], m["n_test"], m["positives"])


def experiment(splits: DataFrame, mode: str, family: str) -> tuple[bundles.Bundle, list[tuple]]:
    """Tune, refit and evaluate ``family`` for every label in one mode; returns the bundle and metric rows."""
    parts, rows_out = {}, []
    tab = txt = rows = None
    for label in LABELS:
        if mode != "tabular" or rows is None:  # tabular inputs are the same for all labels
            tab, txt = fit_preprocessing(splits, mode, label)
            rows = design_rows(splits, mode, tab, txt)
        fitted, metrics = label_run(rows, mode, family, label)
        rows_out.append(metrics)
        parts[label] = bundles.LabelModel(tab, txt, fitted)
    return bundles.Bundle(mode, parts), rows_out


METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "n_test", "positives")
EXPERIMENT_SCHEMA = (
    "mode string, model string, label string, best_params string, accuracy double, precision double, "
    "recall double, f1 double, roc_auc double, n_test bigint, positives bigint"
)


def experiment_designs(splits: DataFrame, folds: int) -> tuple[DataFrame, preparation.TabularState, dict]:
    """One wide table with the inputs of every mode and label, and the fitted preprocessing.

    Columns: split, labels, ``tab_features``, and for each label its text
    vector ``text_<label>`` and training fold ``fold_<label>``.  Imputation
    and term weights don't depend on the label and are fitted once; only the
    choice of terms is made for each label.
    """
    train = splits.where(F.col("split") == "train")
    tabular, scaled = preparation.fit_apply_tabular(train, splits)
    wide = splits.select("hadm_id", "split", *LABELS).join(
        scaled.select("hadm_id", F.array(*tabular.cols).cast("array<double>").alias("tab_features")), "hadm_id")
    weights, idf = text.tfidf(train, splits)
    weights, idf = weights.checkpoint(), idf.checkpoint()
    states = {}
    for label in LABELS:
        known = weights.join(train.select("hadm_id"), "hadm_id", "left_semi")
        chosen = text.chi2_scores(known, train, label).where(F.col("selected") == 1)
        states[label] = preparation.TextState(idf, sorted(r.term for r in chosen.select("term").collect()))
        vectors = text.text_vectors(weights, states[label].terms, splits).withColumnRenamed("text_features", f"text_{label}")
        fold = sampling.stratified_folds(train.select("hadm_id", label), label, folds).select(
            "hadm_id", F.col("fold").alias(f"fold_{label}"))
        wide = wide.join(vectors, "hadm_id").join(fold, "hadm_id", "left")
    # Every boosting round runs a task for each partition, so small tables get few.
    return wide.coalesce(1 + splits.count() // models.ROWS_PER_TASK).checkpoint(), tabular, states


def design_of(wide: DataFrame, mode: str, label: str) -> DataFrame:
    """(hadm_id, split, label, fold, features) of one mode and label."""
    parts = {"tabular": ["tab_features"], "text": [f"text_{label}"], "both": [f"text_{label}", "tab_features"]}[mode]
    return wide.select("hadm_id", "split", label, F.col(f"fold_{label}").alias("fold"), F.concat(*parts).alias("features"))


def tuned_models(designs: dict, runs: list[tuple], folds: int, parallelism: int) -> dict[tuple, models.FittedModel]:
    """The best grid setting of each run (mode, family, label), refit on all training rows of ``designs[mode, label]``.

    One job compares the settings of all runs; the refits are independent
    Spark jobs and share one pool of threads.
    """
    train = {k: rows.where(F.col("split") == "train") for k, rows in designs.items()}
    grids = {family: models.GRIDS[family] for family in dict.fromkeys(family for _, family, _ in runs)}
    scores = grid_search.search_scores({k: rows.withColumnRenamed(k[1], "label") for k, rows in train.items()}, grids, folds)

    def refit(run: tuple) -> models.FittedModel:
        mode, family, label = run
        results, best = models.best_setting(models.GRIDS[family], scores[(mode, label), family])
        return models.fit(train[mode, label], family, label, results[best]["params"])

    longest_first = sorted(runs, key=lambda run: run[1] == "logistic")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(longest_first, pool.map(refit, longest_first)))


def fit_threads(spark: SparkSession, parallelism: int | None) -> int:
    """How many fits run side by side: by default one for each core of the cluster, 32 at most."""
    return parallelism or min(32, spark.sparkContext.defaultParallelism)


@dataclass
class Experiments:
    """The fitted model of each run (mode, family, label), its design, the terms of each label and the metrics."""

    fitted: dict[tuple, models.FittedModel]
    designs: dict[tuple, DataFrame]
    terms: dict[str, list[str]]
    metrics: DataFrame


def fit_experiments(spark: SparkSession, source: str, output: str, parallelism: int | None, folds: int) -> Experiments:
    """Tunes, refits and evaluates all eighteen runs and saves their bundles, one folder per mode and family."""
    splits = prepare_splits(materialized_feature_table(spark, source)).checkpoint()
    wide, tabular, states = experiment_designs(splits, folds)
    runs = [(mode, family, label) for mode in preparation.MODES for family in FAMILIES for label in LABELS]
    designs = {(mode, label): design_of(wide, mode, label) for mode in preparation.MODES for label in LABELS}
    fitted = tuned_models(designs, runs, folds, fit_threads(spark, parallelism))

    def evaluate(run: tuple) -> tuple:
        m = test_metrics(fitted[run], designs[run[0], run[2]], run[2])
        return (*run, models.setting_text(fitted[run].params), *(m[c] for c in METRICS))

    def save(pair: tuple) -> None:
        mode, family = pair
        parts = {label: bundles.LabelModel(
            tabular if mode != "text" else None, states[label] if mode != "tabular" else None, fitted[mode, family, label]
        ) for label in LABELS}
        bundles.save_bundle(bundles.Bundle(mode, parts), f"{output}/{mode}-{family}")

    with ThreadPoolExecutor(max_workers=fit_threads(spark, parallelism)) as pool:
        saved = pool.map(save, [(mode, family) for mode in preparation.MODES for family in FAMILIES])
        metrics = spark.createDataFrame(list(pool.map(evaluate, runs)), EXPERIMENT_SCHEMA)
        list(saved)  # raises what failed
    return Experiments(fitted, designs, {label: state.terms for label, state in states.items()}, metrics)


def run_risk_experiments(spark: SparkSession, source: str, output: str | None = None,
                         parallelism: int | None = None, folds: int = 3) -> DataFrame:
    """Eighteen runs (3 modes x 2 families x 3 labels): tuned, refit, evaluated; each bundle saved.

    Bundles go to ``output`` (default: a fresh folder under the checkpoint
    root), one folder per mode and family.
    """
    return fit_experiments(spark, source, output or scratch_dir(spark, "bundles"), parallelism, folds).metrics


def run_attributions(fitted: models.FittedModel, test: DataFrame) -> DataFrame:
    """(hadm_id, attributions) of a model's log-odds for every test row, with all test rows as the background."""
    if fitted.family == "logistic":
        return attributions.linear_contributions(test, fitted.model.coefficients.toArray())
    return shapley.boosted_attributions(test, fitted.model)


def explain_risk_experiments(spark: SparkSession, source: str, output: str | None = None,
                             parallelism: int | None = None, folds: int = 3, top: int = 20) -> DataFrame:
    """The ``top`` features and note terms that move each run's test predictions most.

    Importance is the mean absolute attribution over the test rows; equal ones
    go by their place in the model input.  Bundles, ``metrics`` and
    ``attributions`` are kept side by side in ``output`` (default: a fresh
    folder under the checkpoint root).
    """
    output = output or scratch_dir(spark, "explained")
    done = fit_experiments(spark, source, output, parallelism, folds)

    def ranked(run: tuple) -> DataFrame:
        mode, family, label = run
        terms = done.terms[label] if mode != "tabular" else []
        names = terms + (MODEL_FEATURES if mode != "text" else [])
        test = done.designs[mode, label].where(F.col("split") == "test")
        found = attributions.importance(run_attributions(done.fitted[run], test))
        return found.select(
            F.lit(mode).alias("mode"), F.lit(family).alias("model"), F.lit(label).alias("label"), "pos",
            F.when(F.col("pos") < len(terms), "text").otherwise("tabular").alias("source"),
            F.get(F.array(*map(F.lit, names)), F.col("pos")).alias("feature"), "importance")

    with ThreadPoolExecutor(max_workers=fit_threads(spark, parallelism)) as pool:
        found = reduce(DataFrame.unionByName, pool.map(ranked, done.fitted))
    place = F.row_number().over(Window.partitionBy("mode", "model", "label").orderBy(F.desc("importance"), "pos"))
    found = found.withColumn("rank", place).where(F.col("rank") <= top)
    done.metrics.write.parquet(f"{output}/metrics")
    found.select("mode", "model", "label", "rank", "source", "feature", "importance").write.parquet(f"{output}/attributions")
    return spark.read.parquet(f"{output}/attributions")


def train_bundle(spark: SparkSession, source: str, path: str, mode: str = "tabular",
                 family: str = "logistic") -> bundles.Bundle:
    """Run one experiment (mode, family), save its bundle to ``path`` and return it."""
    splits = prepare_splits(materialized_feature_table(spark, source)).checkpoint()
    fitted, _ = experiment(splits, mode, family)
    bundles.save_bundle(fitted, path)
    return fitted


def save_model_bundle(spark: SparkSession, source: str) -> DataFrame:
    """Scores of every feature row per label before saving a bundle and after loading it elsewhere."""
    root = scratch_dir(spark, "bundle")
    fitted = train_bundle(spark, source, f"{root}/saved")
    loaded_first = bundles.load_bundle(spark.newSession(), f"{root}/saved")
    bundles.save_bundle(loaded_first, f"{root}/copied")
    loaded = bundles.load_bundle(spark.newSession(), f"{root}/copied")
    features = preparation.fill_missing_text(materialized_feature_table(spark, source))
    before = bundles.score_bundle(fitted, features).withColumnRenamed("proba", "proba_saved")
    after = bundles.score_bundle(loaded, features).withColumnRenamed("proba", "proba_loaded")
    return before.join(after, ["label", "hadm_id"]).select("label", "hadm_id", "proba_saved", "proba_loaded")


def apply_preprocessing(spark: SparkSession, source: str, mode: str = "both",
                        label: str = "mort_target") -> DataFrame:
    """Replay a saved bundle's preprocessing on every feature row: its design vector, without refitting."""
    root = scratch_dir(spark, "preprocessing")
    splits = prepare_splits(materialized_feature_table(spark, source))
    tab, txt = fit_preprocessing(splits, mode, label)
    train = splits.where(F.col("split") == "train")
    fitted = models.fit(design_rows(train, mode, tab, txt), "logistic", label)
    bundles.save_bundle(bundles.Bundle(mode, {label: bundles.LabelModel(tab, txt, fitted)}), root)
    state = bundles.load_bundle(spark, root).parts[label]
    features = preparation.fill_missing_text(materialized_feature_table(spark, source))
    return preparation.design_vectors(mode, features, state.tabular, state.text)


def patient_scores(bundle: bundles.Bundle, features: DataFrame) -> DataFrame:
    """(subject_id, hadm_id) and the probabilities of the three labels for each row of ``features``, which are read twice."""
    wide = bundles.score_bundle(bundle, features).join(features.select("hadm_id", "subject_id"), "hadm_id").groupBy(
        "subject_id", "hadm_id").pivot("label", list(PROBABILITY_COLUMNS)).agg(F.first("proba"))
    return wide.select("subject_id", "hadm_id", *[F.col(lbl).alias(col) for lbl, col in PROBABILITY_COLUMNS.items()])


def score_patients(spark: SparkSession, source: str, bundle_path: str,
                   ids: str | Iterable[int] | DataFrame) -> DataFrame:
    """Probabilities of the three labels for each distinct requested subject_id.

    ``ids`` is a list of ids, a table with ``subject_id`` or a CSV path.
    Features are built only for the requested patients; ids that are
    unknown or not eligible get NULL probabilities.
    """
    requested = read_cohort(spark, ids).where(F.col("subject_id").isNotNull()).select("subject_id").distinct()
    bundle = bundles.load_bundle(spark, bundle_path)
    features = preparation.fill_missing_text(build_feature_table(ClinicalTables(spark, source), requested)).checkpoint()
    wide = patient_scores(bundle, features)
    return requested.join(wide, "subject_id", "left").select(
        "subject_id", "mortality_proba", "prolonged_LOS_proba", "readmission_proba")


def score_subjects(spark: SparkSession, source: str) -> DataFrame:
    """Score the cohort table's patients with a freshly trained and saved tabular logistic bundle."""
    path = scratch_dir(spark, "scoring-bundle")
    train_bundle(spark, source, path)
    return score_patients(spark, source, path, ClinicalTables(spark, source).cohort)
