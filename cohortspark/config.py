"""Thresholds and fixed feature lists shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

# Observation window: events up to admission + 42 hours feed the features.
WINDOW_HOURS = 42
# Exclusion rules of the cohort.
MIN_STAY_HOURS = 24
EARLIEST_OUTCOME_HOURS = 48
# Outcome horizons.
OUTCOME_HORIZON_DAYS = 30
PROLONGED_STAY_HOURS = 168

TEST_SHARE = 0.2
SEED = 0
TEXT_FEATURES = 400
BOOTSTRAP_REPLICATES = 20
BOOTSTRAP_FRACTION = 0.2
PROBABILITY_BINS = 10
CURVE_GRID_POINTS = 100

# The twenty lab features, alphabetical (their order in the model input).
LAB_FEATURES = [
    "albumin", "anion_gap", "bicarbonate", "bilirubin", "bun", "chloride",
    "creatinine", "glucose", "hematocrit", "hemoglobin", "inr", "lactate",
    "magnesium", "phosphate", "platelet", "potassium", "pt", "ptt", "sodium",
    "wbc",
]
# The eight vital signs that get window statistics (weight is kept apart).
VITAL_FEATURES = [
    "diasbp", "glucose", "heartrate", "meanbp", "resprate", "spo2", "sysbp",
    "tempc",
]
VITAL_STATS = ["max", "min", "mean"]
VITAL_STAT_COLUMNS = [f"{f}_{s}" for s in VITAL_STATS for f in VITAL_FEATURES]
WEIGHT_FEATURE = "weight"
FAHRENHEIT_FEATURE = "tempf"
CELSIUS_FEATURE = "tempc"

ETHNICITY_GROUPS = ["asian", "black", "hispanic", "other", "white"]
ETHNICITY_COLUMNS = [f"eth_{g}" for g in ETHNICITY_GROUPS]
DEMOGRAPHIC_FEATURES = ["gender", "age"] + ETHNICITY_COLUMNS
MEDICATION_FEATURES = ["meds_count", "meds_unique_count"]

# The 54 tabular model inputs, in model order.
MODEL_FEATURES = (
    DEMOGRAPHIC_FEATURES
    + VITAL_STAT_COLUMNS
    + LAB_FEATURES
    + [WEIGHT_FEATURE]
    + MEDICATION_FEATURES
)

LABELS = ["readmission_target", "mort_target", "prolonged_stay_target"]
NOTE_COLUMNS = ["first_notes", "all_notes"]
# Note categories, matched exactly (case and spaces matter).
ALL_NOTES_CATEGORIES = ["Nursing", "Nursing/other", "Physician"]
LATEST_NOTES_CATEGORIES = ["Nursing", "Nursing/other"]
MISSING_NOTE_TEXT = "Unknown"


@dataclass(frozen=True)
class CohortRules:
    """Exclusion thresholds of the cohort of first admissions.

    ``age_above`` and ``age_below`` are exclusive bounds; the default keeps
    every patient older than 0 with no upper cap.  ``above=18, below=90``
    restricts the cohort to adults under 90.
    """

    min_stay_hours: int = MIN_STAY_HOURS
    earliest_outcome_hours: int = EARLIEST_OUTCOME_HOURS
    age_above: int = 0
    age_below: int | None = None


DEFAULT_RULES = CohortRules()
