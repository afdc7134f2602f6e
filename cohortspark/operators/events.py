"""Measurement events inside the observation window of each admission.

Plan shape for a measurement table (labevents or chartevents):

1. Scan with ``itemid IN (dictionary ids)`` and ``valuenum IS NOT NULL``; both
   reach the Parquet reader as pushed filters.  The id list comes from a
   dictionary whose size is checked first.
2. Attach the dictionary by a broadcast join (it is checked to be small) and
   keep values inside the item's inclusive range, in the item's own units.
3. Join the admissions of interest on (hadm_id, subject_id) and keep events
   in [admittime, admittime + 42 h].  This is a shuffle join on hadm_id; a
   single admission holding a large share of all events is split by adaptive
   skew handling, and the time filter runs right after the join.
4. One aggregate per admission computes every feature at once (conditional
   aggregates instead of a pivot), so each table is shuffled once, and
   partial aggregation shrinks hot admissions before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.config import (
    ALL_NOTES_CATEGORIES, CELSIUS_FEATURE, FAHRENHEIT_FEATURE, LAB_FEATURES, LATEST_NOTES_CATEGORIES,
    VITAL_FEATURES, WEIGHT_FEATURE, WINDOW_HOURS,
)
from cohortspark.functions.clinical import fahrenheit_to_celsius, hours, hours_between
from cohortspark.operators.bounded import within_ids

ADMISSION_KEYS = ["subject_id", "hadm_id", "admittime"]


def window_bounds(time_col: str, window_hours: float = WINDOW_HOURS, lower: bool = True) -> Column:
    """time within [admittime, admittime + window] (or only the upper bound)."""
    t = F.col(time_col)
    upper = t <= F.col("admittime") + hours(window_hours)
    return (t >= F.col("admittime")) & upper if lower else t.isNotNull() & upper


def valid_measurements(events: DataFrame, dictionary: DataFrame, drop_errors: bool = False) -> DataFrame:
    """Events of dictionary items with a value inside the item's range.

    Returns row_id, subject_id, hadm_id, itemid, charttime, valuenum, feature.
    Rows with a NULL hadm_id are dropped.  ``drop_errors`` removes rows with
    error = 1 and keeps error 0 or NULL.
    """
    dic = dictionary.select("itemid", "feature", "min", "max")
    cond = within_ids(dic, "itemid") & F.col("valuenum").isNotNull() & F.col("hadm_id").isNotNull()
    if drop_errors:
        cond = cond & ~F.col("error").eqNullSafe(1)
    return (
        events.where(cond)
        .select("row_id", "subject_id", "hadm_id", "itemid", "charttime", "valuenum")
        .join(dic, "itemid")
        .where(F.col("valuenum").between(F.col("min"), F.col("max")))
        .drop("min", "max")
    )


def in_window(events: DataFrame, admissions: DataFrame, window_hours: float = WINDOW_HOURS) -> DataFrame:
    """Events joined to their admission on (hadm_id, subject_id) inside [admit, admit + window]."""
    adm = admissions.select(*ADMISSION_KEYS)
    return events.join(adm, ["hadm_id", "subject_id"]).where(window_bounds("charttime", window_hours))


def window_labs(labevents: DataFrame, lab_dictionary: DataFrame, admissions: DataFrame,
                window_hours: float = WINDOW_HOURS) -> DataFrame:
    """Counting lab events of the given admissions (long form, with admittime)."""
    return in_window(valid_measurements(labevents, lab_dictionary), admissions, window_hours)


def window_vitals(chartevents: DataFrame, vital_dictionary: DataFrame, admissions: DataFrame,
                  window_hours: float = WINDOW_HOURS) -> DataFrame:
    """Counting chart events of the given admissions; tempf already converted to tempc."""
    valid = valid_measurements(chartevents, vital_dictionary, drop_errors=True)
    is_f = F.col("feature") == FAHRENHEIT_FEATURE
    converted = valid.withColumns({
        "valuenum": F.when(is_f, fahrenheit_to_celsius("valuenum")).otherwise(F.col("valuenum")),
        "feature": F.when(is_f, F.lit(CELSIUS_FEATURE)).otherwise(F.col("feature")),
    })
    return in_window(converted, admissions, window_hours)


def event_order() -> Column:
    """Chart time, then row_id, as one number: microseconds since 1970 followed by 19 digits for row_id.

    Aggregates over a number are hashed; over a struct they would sort all events first.
    """
    seconds = F.unix_date(F.col("charttime").cast("date")).cast("bigint") * 86_400 + F.expr(
        "hour(charttime) * 3600 + minute(charttime) * 60")
    micros = seconds * 1_000_000 + F.expr("CAST(extract(SECOND FROM charttime) * 1000000 AS BIGINT)")
    shifted = micros.cast("decimal(18,0)") * F.lit("1" + 19 * "0").cast("decimal(20,0)")
    return (shifted + F.col("row_id").cast("decimal(19,0)")).cast("decimal(38,0)")


def earliest(feature: str) -> Column:
    """Value of the earliest event of one feature, ties to the smaller row_id."""
    hit = F.col("feature") == feature
    return F.min_by(F.when(hit, F.col("valuenum")), F.when(hit, event_order())).alias(feature)


def first_lab_values(labs_in_window: DataFrame) -> DataFrame:
    """Earliest counting value of each of the twenty lab features, one row per admission."""
    return labs_in_window.groupBy("subject_id", "hadm_id").agg(*[earliest(f) for f in LAB_FEATURES])


def vital_stat_aggregates() -> list[Column]:
    """max, min and mean of each vital sign, as ``<feature>_<stat>`` columns."""
    fns = {"max": "max", "min": "min", "mean": "avg"}
    return [
        F.expr(f"{fns[stat]}(CASE WHEN feature = '{f}' THEN valuenum END)").alias(f"{f}_{stat}")
        for stat in ("max", "min", "mean")
        for f in VITAL_FEATURES
    ]


def vital_window_stats(vitals_in_window: DataFrame) -> DataFrame:
    """Max, min and mean of the eight vital signs per admission (weight excluded)."""
    non_weight = vitals_in_window.where(F.col("feature") != WEIGHT_FEATURE)
    return non_weight.groupBy("subject_id", "hadm_id").agg(*vital_stat_aggregates())


def first_weight(vitals_in_window: DataFrame) -> DataFrame:
    """Earliest counting weight per admission."""
    w = vitals_in_window.where(F.col("feature") == WEIGHT_FEATURE)
    return w.groupBy("subject_id", "hadm_id").agg(earliest(WEIGHT_FEATURE))


def vital_block(vitals_in_window: DataFrame) -> DataFrame:
    """Vital statistics and first weight in one aggregate (one shuffle of chartevents).

    One row per admission with any counting vital, weight included: the full
    outer combination of the statistics and the weight.
    """
    return vitals_in_window.groupBy("subject_id", "hadm_id").agg(
        *vital_stat_aggregates(), earliest(WEIGHT_FEATURE)
    )


def vital_window_medians(vitals_in_window: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each vital sign per admission.

    ``percentile_approx`` returns one of the observed values and keeps a
    bounded sketch per group, so a very busy admission costs no more memory
    than a quiet one.  Its rank error is at most n / accuracy.
    """
    non_weight = vitals_in_window.where(F.col("feature") != WEIGHT_FEATURE)
    return non_weight.groupBy("hadm_id").agg(*[
        F.percentile_approx(F.when(F.col("feature") == f, F.col("valuenum")), 0.5, accuracy).alias(f"{f}_median")
        for f in VITAL_FEATURES
    ])


def window_measurements(labs_in_window: DataFrame, vitals_in_window: DataFrame) -> DataFrame:
    """Every counting lab and vital event in long form with its hour offset."""
    def shape(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            "row_id",
            "hadm_id",
            "feature",
            "charttime",
            hours_between("admittime", "charttime").alias("hours"),
            F.col("valuenum").alias("value"),
        )
    return shape(labs_in_window, "lab").unionByName(shape(vitals_in_window, "vital"))


def medications_in_window(prescriptions: DataFrame, admissions: DataFrame, window_hours: float = WINDOW_HOURS) -> DataFrame:
    """Prescriptions of the given admissions started up to admission + window (no lower bound)."""
    adm = admissions.select(*ADMISSION_KEYS)
    rx = prescriptions.where(F.col("startdate").isNotNull()).select("hadm_id", "startdate", "drug")
    return rx.join(adm, "hadm_id").where(window_bounds("startdate", window_hours, lower=False))


def medication_counts(meds_in_window: DataFrame) -> DataFrame:
    """Prescription rows and distinct non-NULL drug strings per admission."""
    return meds_in_window.groupBy("subject_id", "hadm_id").agg(
        F.count(F.lit(1)).alias("meds_count"),
        F.count_distinct("drug").alias("meds_unique_count"),
    )


def approx_medication_distinct(meds_in_window: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact prescription counts and HyperLogLog++ distinct drug estimates per admission."""
    return meds_in_window.groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("meds_count"),
        F.approx_count_distinct("drug", rsd).alias("meds_unique_approx"),
    )


def notes_in_window(
    notes: DataFrame, patients: DataFrame, admissions: DataFrame, window_hours: float = WINDOW_HOURS
) -> DataFrame:
    """Notes of the given admissions with a charttime up to admission + window.

    The note's own subject must exist in patients; there is no lower time
    bound, and categories keep their exact spelling.
    """
    adm = admissions.select(*ADMISSION_KEYS)
    n = (
        notes.where(F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull())
        .select("row_id", "subject_id", "hadm_id", "charttime", "category", "text")
        .join(patients.select("subject_id"), "subject_id", "left_semi")
        .drop("subject_id")
    )
    return n.join(adm, "hadm_id").where(window_bounds("charttime", window_hours, lower=False))


def latest_of(category: str) -> Column:
    hit = F.col("category") == category
    order = F.struct(F.col("charttime"), (-F.col("row_id")).alias("neg_row_id"))
    return F.max_by(F.when(hit, F.col("text")), F.when(hit, order))


def note_aggregates() -> list[Column]:
    """first_notes and all_notes of one admission's counting notes.

    all_notes joins the Nursing, Nursing/other and Physician texts with one
    space in (charttime, row_id) order.  first_notes is the latest Nursing
    note followed by the latest Nursing/other note.  A column without notes
    is NULL.
    """
    in_all = F.col("category").isin(ALL_NOTES_CATEGORIES)
    parts = F.collect_list(F.when(in_all, F.struct("charttime", "row_id", "text")))
    all_notes = F.array_join(F.transform(F.array_sort(parts), lambda s: s["text"]), " ")
    latest = [latest_of(c) for c in LATEST_NOTES_CATEGORIES]
    first_notes = F.when(
        F.coalesce(*latest).isNotNull(), F.concat_ws(" ", *latest)
    )
    return [
        first_notes.alias("first_notes"),
        F.when(F.count_if(in_all) > 0, all_notes).alias("all_notes"),
    ]


def note_texts(notes_window: DataFrame) -> DataFrame:
    """The two note texts per admission with any counting note."""
    return notes_window.groupBy("subject_id", "hadm_id").agg(*note_aggregates())


def latest_note_per_category(notes_window: DataFrame) -> DataFrame:
    """Latest counting note per (admission, exact category), ties to the smaller row_id."""
    order = F.struct(F.col("charttime"), (-F.col("row_id")).alias("neg_row_id"))
    latest = F.max_by(F.struct("row_id", "charttime", "text"), order).alias("note")
    return notes_window.groupBy("hadm_id", "category").agg(latest).select(
        "hadm_id", "category", "note.row_id", "note.charttime", "note.text"
    )
