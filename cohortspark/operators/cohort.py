"""Cohort selection: first charted admission per patient, exclusion rules,
demographics and outcome labels.

Plan shape: admissions are ranked per patient with ``row_number`` filtered to
the first ranks, which Spark runs as a partial top-n before the shuffle
(``WindowGroupLimit``), so even a patient with very many admissions sends at
most n rows per map task.  The ranked admissions are already partitioned by
``subject_id``; patients join them on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import DEFAULT_RULES, ETHNICITY_GROUPS, CohortRules, OUTCOME_HORIZON_DAYS, PROLONGED_STAY_HOURS
from cohortspark.functions.clinical import (
    age_years, days, ethnicity_group, flag, gender_flag, hours, hours_between, one_hot, stay_hours,
)

ATTRITION_RULES = [
    "first_admission",
    "stay_over_24h",
    "no_death_within_48h",
    "observable_at_48h",
    "age_above_0",
]


def charted_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions with charted data; only these are ranked or counted."""
    return admissions.where(F.col("has_chartevents_data") == 1)


def restrict_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of the listed patients; repeated or unknown ids change nothing."""
    ids = cohort.select("subject_id").where(F.col("subject_id").isNotNull())
    return df.join(ids, "subject_id", "left_semi")


def ranked_admissions(admissions: DataFrame, max_rank: int) -> DataFrame:
    """Charted admissions with ``admission_rank`` 1..max_rank per patient.

    Ranks follow admittime, ties to the smaller hadm_id.  Only the first
    ``max_rank`` survive, which lets Spark cut each patient's rows to
    ``max_rank`` before the shuffle.
    """
    w = Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")
    return (
        charted_admissions(admissions)
        .select("subject_id", "hadm_id", "admittime", "dischtime", "ethnicity")
        .withColumn("admission_rank", F.row_number().over(w))
        .where(F.col("admission_rank") <= max_rank)
    )


def nth_admission(admissions: DataFrame, n: int = 2) -> DataFrame:
    """Each patient's n-th charted admission, with no exclusion applied."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return (
        ranked_admissions(admissions, n)
        .where(F.col("admission_rank") == n)
        .select("subject_id", "hadm_id", "admittime", "dischtime", F.lit(n).cast("int").alias("n"))
    )


def first_admissions(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """First charted admission of every patient that has a patients row.

    Columns: subject_id, hadm_id, admittime, dischtime, ethnicity,
    admittime_second (the next charted admission, NULL if none), gender,
    dob, dod.  The first admission is chosen before any rule applies, so a
    later admission never replaces one that fails a rule.
    """
    ranked = ranked_admissions(admissions, 2)
    per_patient = ranked.groupBy("subject_id").agg(
        F.max(F.when(F.col("admission_rank") == 1, F.col("hadm_id"))).alias("hadm_id"),
        F.max(F.when(F.col("admission_rank") == 1, F.col("admittime"))).alias("admittime"),
        F.max(F.when(F.col("admission_rank") == 1, F.col("dischtime"))).alias("dischtime"),
        F.max(F.when(F.col("admission_rank") == 1, F.col("ethnicity"))).alias("ethnicity"),
        F.max(F.when(F.col("admission_rank") == 2, F.col("admittime"))).alias("admittime_second"),
    )
    pats = patients.select("subject_id", "gender", "dob", "dod")
    return per_patient.join(pats, "subject_id")


def rule_flags(first: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Adds age, stay_hours and one boolean column per exclusion rule."""
    outcome = hours(rules.earliest_outcome_hours)
    stay_ok = F.col("dischtime") > F.col("admittime") + hours(rules.min_stay_hours)
    no_early_death = F.col("dod").isNull() | (F.col("dod") > F.col("admittime") + outcome)
    observable = (F.col("dischtime") >= F.col("admittime") + outcome) | (
        F.col("dod") >= F.col("admittime") + outcome
    )
    age = F.col("age")
    age_ok = age > rules.age_above
    if rules.age_below is not None:
        age_ok = age_ok & (age < rules.age_below)
    return first.withColumns({
        "age": age_years("admittime", "dob"),
        "stay_hours": stay_hours("admittime", "dischtime"),
    }).withColumns({
        "rule_stay": stay_ok,
        "rule_no_early_death": no_early_death,
        "rule_observable": F.coalesce(observable, F.lit(False)),
        "rule_age": age_ok,
    })


RULE_COLUMNS = ["rule_stay", "rule_no_early_death", "rule_observable", "rule_age"]


def eligible_first_admissions(
    admissions: DataFrame, patients: DataFrame, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """First admissions that pass every rule, with helper columns kept.

    Columns: subject_id, hadm_id, admittime, dischtime, ethnicity,
    admittime_second, gender, dob, dod, age, stay_hours.
    """
    flagged = rule_flags(first_admissions(admissions, patients), rules)
    keep = F.lit(True)
    for c in RULE_COLUMNS:
        keep = keep & F.col(c)
    return flagged.where(keep).drop(*RULE_COLUMNS)


def cohort_first_admissions(
    admissions: DataFrame, patients: DataFrame, rules: CohortRules = DEFAULT_RULES
) -> DataFrame:
    """One row per patient whose first charted admission passes every rule."""
    return eligible_first_admissions(admissions, patients, rules).select(
        "subject_id", "hadm_id", "admittime", "dischtime", "dob", "dod", "age", "stay_hours"
    )


def cohort_attrition(admissions: DataFrame, patients: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Admissions left after each rule, applied cumulatively, in one pass.

    Five rows (step, rule, admissions); counts never increase.
    """
    flagged = rule_flags(first_admissions(admissions, patients), rules)
    cumulative = [F.lit(True)]
    for c in RULE_COLUMNS:
        cumulative.append(cumulative[-1] & F.col(c))
    counts = flagged.agg(*[
        F.count_if(cond).alias(f"s{i + 1}") for i, cond in enumerate(cumulative)
    ])
    stack = ", ".join(f"{i + 1}, '{name}', s{i + 1}" for i, name in enumerate(ATTRITION_RULES))
    return counts.select(F.expr(f"stack({len(ATTRITION_RULES)}, {stack}) AS (step, rule, admissions)")).select(
        F.col("step").cast("int"), F.col("rule").cast("string"), F.col("admissions").cast("bigint")
    )


def admission_demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Gender flag, age and ethnicity indicators of every charted admission with a patients row."""
    pats = patients.select("subject_id", "gender", "dob")
    adm = charted_admissions(admissions).select("subject_id", "hadm_id", "admittime", "ethnicity")
    joined = adm.join(pats, "subject_id")
    return joined.select(
        "subject_id",
        "hadm_id",
        gender_flag("gender").alias("gender"),
        age_years("admittime", "dob").alias("age"),
        ethnicity_group("ethnicity").alias("ethnicity_group"),
    ).select("*", *one_hot("ethnicity_group", ETHNICITY_GROUPS, "eth_"))


def label_columns(
    horizon_days: int = OUTCOME_HORIZON_DAYS, prolonged_hours: int = PROLONGED_STAY_HOURS
) -> dict:
    """Readmission, mortality and prolonged-stay labels as 0/1 expressions.

    A NULL comparison (no second admission, no death) gives 0.  Negative
    readmission gaps (overlapping stays) count as readmissions, and a death
    recorded before discharge counts as a death within the horizon.
    """
    horizon = days(horizon_days)
    return {
        "readmission_target": flag(F.col("admittime_second") <= F.col("dischtime") + horizon),
        "mort_target": flag(F.col("dod").isNotNull() & (F.col("dod") <= F.col("dischtime") + horizon)),
        "prolonged_stay_target": flag(F.col("dischtime") >= F.col("admittime") + hours(prolonged_hours)),
    }


def outcome_labels(admissions: DataFrame, patients: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Labels of every eligible first admission."""
    return eligible_first_admissions(admissions, patients, rules).select(
        "subject_id", "hadm_id", "admittime_second", *[c.alias(n) for n, c in label_columns().items()]
    )


def readmission_gaps(admissions: DataFrame) -> DataFrame:
    """Gap from each charted admission's discharge to the patient's next charted admission.

    A patient's admissions are ordered by a window on ``subject_id``; the
    window streams sorted rows (and spills), it does not hold a patient's
    admissions in memory.
    """
    w = Window.partitionBy("subject_id").orderBy("admittime", "hadm_id")
    nxt = charted_admissions(admissions).select(
        "subject_id",
        "hadm_id",
        "dischtime",
        F.lead("hadm_id").over(w).alias("next_hadm_id"),
        F.lead("admittime").over(w).alias("next_admittime"),
    ).where(F.col("next_hadm_id").isNotNull())
    gap = hours_between("dischtime", "next_admittime")
    return nxt.select(
        "subject_id",
        "hadm_id",
        "next_hadm_id",
        gap.alias("gap_hours"),
        flag(F.col("next_admittime") <= F.col("dischtime") + days(OUTCOME_HORIZON_DAYS)).alias("within_30_days"),
    )


def cohort_membership(cohort: DataFrame, patients: DataFrame, eligible: DataFrame) -> DataFrame:
    """For each distinct requested id: times listed, known patient, eligible and its admission."""
    listed = cohort.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("times_listed")
    )
    known = patients.select("subject_id", F.lit(1).alias("known"))
    elig = eligible.select("subject_id", "hadm_id", F.lit(1).alias("eligible"))
    return (
        listed.join(known, "subject_id", "left")
        .join(elig, "subject_id", "left")
        .select(
            "subject_id",
            "times_listed",
            F.coalesce("known", F.lit(0)).cast("int").alias("known"),
            F.coalesce("eligible", F.lit(0)).cast("int").alias("eligible"),
            "hadm_id",
        )
    )


def label_rates_by_group(admissions: DataFrame, patients: DataFrame, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Cohort size and label rates by ethnicity group and gender."""
    elig = eligible_first_admissions(admissions, patients, rules)
    labelled = elig.select(
        gender_flag("gender").alias("gender"),
        ethnicity_group("ethnicity").alias("ethnicity_group"),
        *[c.alias(n) for n, c in label_columns().items()],
    )
    return labelled.groupBy("ethnicity_group", "gender").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mort_target").alias("mort_rate"),
        F.avg("readmission_target").alias("readmission_rate"),
        F.avg("prolonged_stay_target").alias("prolonged_stay_rate"),
    )
