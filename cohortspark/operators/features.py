"""The labelled feature table: one row per eligible first admission.

Columns: subject_id, hadm_id, the 54 model features, first_notes, all_notes
and the three labels.  Keys are kept so that every later step (imputation,
scoring) joins by key and never by row position.

Plan shape: the eligible admissions are computed once from admissions and
patients; each event table is filtered at the scan, joined to them and
aggregated once per admission.  All blocks come out hash-partitioned on
(subject_id, hadm_id), so the final left joins add a single exchange for the
admission side only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortspark.config import (
    DEFAULT_RULES, ETHNICITY_GROUPS, LABELS, MODEL_FEATURES, NOTE_COLUMNS, WINDOW_HOURS, CohortRules,
)
from cohortspark.functions.clinical import ethnicity_group, gender_flag, one_hot
from cohortspark.operators import events as ev
from cohortspark.operators.cohort import eligible_first_admissions, label_columns, restrict_to_cohort
from cohortspark.sources.dictionary import lab_dictionary, vital_dictionary
from cohortspark.sources.tables import ClinicalTables

KEYS = ["subject_id", "hadm_id"]
FEATURE_TABLE_COLUMNS = KEYS + MODEL_FEATURES + NOTE_COLUMNS + LABELS


def admission_rows(eligible: DataFrame) -> DataFrame:
    """Demographic features and labels of eligible admissions."""
    return eligible.select(
        *KEYS,
        "admittime",
        gender_flag("gender").alias("gender"),
        "age",
        *one_hot(ethnicity_group("ethnicity"), ETHNICITY_GROUPS, "eth_"),
        *[c.alias(n) for n, c in label_columns().items()],
    )


def build_feature_table(
    tables: ClinicalTables,
    cohort: DataFrame | None = None,
    rules: CohortRules = DEFAULT_RULES,
    full_measurement_join: bool = False,
) -> DataFrame:
    """Raw tables to one labelled feature row per eligible first admission.

    ``cohort`` restricts the result to the listed patients (a semi-join, so
    repeated ids never double counts).  By default an admission gets its lab
    and vital columns only when it has both lab values and vitals, and loses
    both blocks otherwise; ``full_measurement_join=True`` keeps whichever
    block exists.  Admissions without prescriptions keep NULL medication
    counts, to be imputed later rather than read as zero.
    """
    adm, pat = tables.admissions, tables.patients
    if cohort is not None:
        adm = restrict_to_cohort(adm, cohort)
        pat = restrict_to_cohort(pat, cohort)
    eligible = eligible_first_admissions(adm, pat, rules)
    base = admission_rows(eligible)
    keys = eligible.select("subject_id", "hadm_id", "admittime")

    return features_of_events(base, *window_events(tables, keys), full_measurement_join)


def window_events(tables: ClinicalTables, keys: DataFrame, window_hours: float = WINDOW_HOURS) -> tuple[DataFrame, ...]:
    """The lab events, vital signs, prescriptions and notes that count for the admissions in ``keys``, each with its admittime."""
    return (
        ev.window_labs(tables.labevents, lab_dictionary(tables.lab_items), keys, window_hours),
        ev.window_vitals(tables.chartevents, vital_dictionary(tables.vital_items), keys, window_hours),
        ev.medications_in_window(tables.prescriptions, keys, window_hours),
        ev.notes_in_window(tables.noteevents, tables.patients, keys, window_hours),
    )


def features_of_events(base: DataFrame, labs: DataFrame, vitals: DataFrame, meds: DataFrame, notes: DataFrame,
                       full_measurement_join: bool = False) -> DataFrame:
    """The feature table of the admissions in ``base`` from the events of their windows."""
    return joined_features(base, ev.first_lab_values(labs), ev.vital_block(vitals), ev.medication_counts(meds),
                           ev.note_texts(notes), full_measurement_join)


def features_by_window(tables: ClinicalTables, windows: Sequence[float], rules: CohortRules = DEFAULT_RULES) -> dict[float, DataFrame]:
    """The feature table of every eligible first admission for each of several observation windows, in hours.

    The events of the longest window are kept once, so that the raw tables are read once.
    """
    eligible = eligible_first_admissions(tables.admissions, tables.patients, rules).checkpoint()
    events = [e.checkpoint() for e in window_events(tables, eligible.select(*KEYS, "admittime"), max(windows))]
    times = ("charttime", "charttime", "startdate", "charttime")

    def up_to(hours: float) -> list[DataFrame]:
        return [e.where(ev.window_bounds(time, hours, lower=False)) for e, time in zip(events, times)]

    return {hours: features_of_events(admission_rows(eligible), *up_to(hours)) for hours in windows}


def joined_features(base: DataFrame, labs: DataFrame, vitals: DataFrame, meds: DataFrame, notes: DataFrame,
                    full_measurement_join: bool = False) -> DataFrame:
    """The feature table from its parts, each with one row per admission."""
    measurements = vitals.join(labs, KEYS, "full" if full_measurement_join else "inner")
    table = base.join(measurements, KEYS, "left").join(meds, KEYS, "left").join(notes, KEYS, "left")
    return table.select(*FEATURE_TABLE_COLUMNS)


def eligible_window_keys(tables: ClinicalTables, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """(subject_id, hadm_id, admittime) of every eligible first admission."""
    return eligible_first_admissions(tables.admissions, tables.patients, rules).select(
        "subject_id", "hadm_id", "admittime"
    )
