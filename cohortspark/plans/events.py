"""Event-window jobs over eligible first admissions, and feature-table summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import LABELS, MODEL_FEATURES, NOTE_COLUMNS
from cohortspark.operators import events as ev
from cohortspark.operators import drift, quality
from cohortspark.operators.cohort import eligible_first_admissions, label_columns
from cohortspark.operators.features import build_feature_table, eligible_window_keys
from cohortspark.operators.sampling import train_test_split
from cohortspark.session import scratch_dir
from cohortspark.sources.dictionary import item_dictionary as build_item_dictionary
from cohortspark.sources.dictionary import lab_dictionary, vital_dictionary
from cohortspark.sources.exports import export_table, exported_table
from cohortspark.sources.tables import ClinicalTables


def _labs(t: ClinicalTables) -> DataFrame:
    return ev.window_labs(t.labevents, lab_dictionary(t.lab_items), eligible_window_keys(t))


def _vitals(t: ClinicalTables) -> DataFrame:
    return ev.window_vitals(t.chartevents, vital_dictionary(t.vital_items), eligible_window_keys(t))


def item_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Both item dictionaries as one normalised lookup."""
    t = ClinicalTables(spark, source)
    return build_item_dictionary(t.lab_items, t.vital_items)


def first_lab_values(spark: SparkSession, source: str) -> DataFrame:
    """Earliest valid value of each lab feature within 42 hours of each eligible first admission."""
    return ev.first_lab_values(_labs(ClinicalTables(spark, source)))


def vital_window_stats(spark: SparkSession, source: str) -> DataFrame:
    """Min, max and mean of eight vital signs within 42 hours of each eligible first admission."""
    return ev.vital_window_stats(_vitals(ClinicalTables(spark, source)))


def first_weight(spark: SparkSession, source: str) -> DataFrame:
    """Earliest valid weight within 42 hours of each eligible first admission."""
    return ev.first_weight(_vitals(ClinicalTables(spark, source)))


def vital_window_medians(spark: SparkSession, source: str) -> DataFrame:
    """Approximate per-admission median of each vital sign within 42 hours."""
    return ev.vital_window_medians(_vitals(ClinicalTables(spark, source)))


def _meds(t: ClinicalTables) -> DataFrame:
    return ev.medications_in_window(t.prescriptions, eligible_window_keys(t))


def medication_counts(spark: SparkSession, source: str) -> DataFrame:
    """Prescriptions and distinct drugs ordered up to 42 hours after each eligible first admission."""
    return ev.medication_counts(_meds(ClinicalTables(spark, source)))


def approx_medication_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Exact prescription counts with approximate distinct drug counts per eligible admission."""
    return ev.approx_medication_distinct(_meds(ClinicalTables(spark, source)))


def _notes(t: ClinicalTables) -> DataFrame:
    return ev.notes_in_window(t.noteevents, t.patients, eligible_window_keys(t))


def note_texts(spark: SparkSession, source: str) -> DataFrame:
    """Latest nursing notes and all nursing and physician notes of the first 42 hours."""
    return ev.note_texts(_notes(ClinicalTables(spark, source)))


def latest_note_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Latest note of each exact category within 42 hours of each eligible first admission."""
    return ev.latest_note_per_category(_notes(ClinicalTables(spark, source)))


def window_measurements(spark: SparkSession, source: str) -> DataFrame:
    """Every valid lab and vital measurement of the first 42 hours, in long form."""
    t = ClinicalTables(spark, source)
    return ev.window_measurements(_labs(t), _vitals(t))


def prolonged_stay_vitals(spark: SparkSession, source: str) -> DataFrame:
    """Vital statistics of the first 42 hours beside the prolonged-stay label."""
    t = ClinicalTables(spark, source)
    stats = ev.vital_window_stats(_vitals(t))
    labels = eligible_first_admissions(t.admissions, t.patients).select(
        "hadm_id", label_columns()["prolonged_stay_target"].alias("prolonged_stay_target")
    )
    return stats.join(labels, "hadm_id").select(*stats.columns, "prolonged_stay_target")


def labs_vitals_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Eligible first admissions counted by which feature blocks they have."""
    t = ClinicalTables(spark, source)
    keys = eligible_window_keys(t)
    vit = _vitals(t)
    blocks = {
        "has_labs": ev.first_lab_values(_labs(t)).select("hadm_id"),
        "has_vitals": vit.select("hadm_id").distinct(),
        "has_meds": ev.medication_counts(_meds(t)).select("hadm_id"),
        "has_notes": ev.note_texts(_notes(t)).where(F.col("all_notes").isNotNull()).select("hadm_id"),
    }
    flagged = keys.select("hadm_id")
    for name, ids in blocks.items():
        flagged = flagged.join(ids.withColumn(name, F.lit(1)), "hadm_id", "left")
    return flagged.groupBy(*[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in blocks]).agg(
        F.count(F.lit(1)).alias("admissions")
    )


def out_of_range_events(spark: SparkSession, source: str) -> DataFrame:
    """Missing, below-range, above-range and valid counts of every dictionary item."""
    t = ClinicalTables(spark, source)
    return quality.item_range_profile(t.labevents, t.lab_items, "labevents").unionByName(
        quality.item_range_profile(t.chartevents, t.vital_items, "chartevents")
    )


def event_statuses(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Status-tagged lab and chart events, keyed by source table."""
    t = ClinicalTables(spark, source)
    return {
        "labevents": quality.event_status(t.labevents, t.admissions, t.lab_items, "labevents", False),
        "chartevents": quality.event_status(t.chartevents, t.admissions, t.vital_items, "chartevents", True),
    }


def ingest_events(spark: SparkSession, source: str, target: str) -> None:
    """Write accepted events to ``target/accepted/<table>`` and the rest to ``target/quarantine/<table>``.

    Each output is written with overwrite mode through Spark's commit
    protocol, so a run restarted after a stop rewrites the same folders and
    neither loses nor repeats rows.
    """
    for table, df in event_statuses(spark, source).items():
        df.where(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(
            f"{target}/accepted/{table}")
        df.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{target}/quarantine/{table}")


def ingest_clinical_events(spark: SparkSession, source: str) -> DataFrame:
    """Status of every raw lab and chart event after an accept/quarantine ingest run.

    Runs the ingest into a fresh folder under the checkpoint root and reads
    both outputs back.
    """
    target = scratch_dir(spark, "ingest")
    ingest_events(spark, source, target)
    cols = ["source_table", "row_id", "hadm_id", "itemid"]
    parts = []
    for table in ("labevents", "chartevents"):
        ok = spark.read.parquet(f"{target}/accepted/{table}").select(*cols, F.lit("ok").alias("status"))
        bad = spark.read.parquet(f"{target}/quarantine/{table}").select(*cols, "status")
        parts += [ok, bad]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_table(spark: SparkSession, source: str) -> DataFrame:
    """The labelled feature table of the patients listed in the cohort table."""
    t = ClinicalTables(spark, source)
    return build_feature_table(t, t.cohort)


def materialized_feature_table(spark: SparkSession, source: str) -> DataFrame:
    """The feature table computed once and checkpointed to the shared checkpoint folder.

    Jobs that run several actions over the feature table (fits, counts,
    broadcasts) read it back from there instead of recomputing every event
    aggregate per action, and its lineage is cut.
    """
    return feature_table(spark, source).checkpoint(eager=True)


def export_feature_splits(spark: SparkSession, source: str, output: str | None = None, fmt: str = "csv") -> DataFrame:
    """Writes the feature table for other tools, training and test rows apart, and returns what the files hold.

    ``output`` is a new folder; without it, files go to the shared scratch
    folder. A fifth of the rows, drawn at random but repeatably, are for tests.
    """
    rows = train_test_split(materialized_feature_table(spark, source))
    output = output or scratch_dir(spark, "feature-splits")
    export_table(rows, output, fmt, ["split"])
    return exported_table(spark, output, rows.schema, fmt)


def class_weights_of(features: DataFrame) -> DataFrame:
    """Balanced class weights N / (2 n) and the negative-to-positive ratio per label."""
    total = features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(lbl) == c).alias(f"{lbl}__{c}") for lbl in LABELS for c in (0, 1)],
    )
    stack = ", ".join(f"'{lbl}', {c}, `{lbl}__{c}`" for lbl in LABELS for c in (0, 1))
    long = total.select("total_rows", F.expr(f"stack({2 * len(LABELS)}, {stack}) AS (label, class, n)"))
    pos = long.where(F.col("class") == 1).select("label", F.col("n").alias("_pos"))
    neg = long.where(F.col("class") == 0).select("label", F.col("n").alias("_neg"))
    return long.join(pos, "label").join(neg, "label").select(
        "label",
        F.col("class").cast("int"),
        F.col("n").cast("bigint"),
        F.try_divide(F.col("total_rows").cast("double"), F.col("n") * 2.0).alias("weight"),
        F.try_divide(F.col("_neg").cast("double"), F.col("_pos").cast("double")).alias("neg_pos_ratio"),
    )


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Balanced class weights and negative-to-positive ratio of each label of the feature table."""
    return class_weights_of(feature_table(spark, source))


def feature_missingness(spark: SparkSession, source: str) -> DataFrame:
    """NULL counts and shares of the 54 features and both note columns, before imputation."""
    ft = feature_table(spark, source)
    cols = MODEL_FEATURES + NOTE_COLUMNS
    counts = ft.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.select("n_rows", F.expr(f"stack({len(cols)}, {stack}) AS (column_name, n_null)")).select(
        "column_name",
        "n_rows",
        F.col("n_null").cast("bigint"),
        F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double")).alias("null_share"),
    )


def check_population_drift(spark: SparkSession, source: str) -> DataFrame:
    """Whether eligible patients outside the cohort table resemble those in it, from whom saved models come, feature by feature."""
    t = ClinicalTables(spark, source)
    listed = t.cohort.where("subject_id is not null").select("subject_id", F.lit(True).alias("listed")).distinct()
    features = build_feature_table(t).select("subject_id", *MODEL_FEATURES).join(listed, "subject_id", "left").checkpoint()
    return drift.feature_drift(features, MODEL_FEATURES, F.col("listed").isNotNull())
