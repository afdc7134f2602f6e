"""Cohort jobs: first admissions, attrition, demographics, labels, ranks and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import cohort as ops
from cohortspark.sources.tables import ClinicalTables


def cohort_first_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Each patient's first charted admission, kept only if it passes every exclusion rule."""
    t = ClinicalTables(spark, source)
    return ops.cohort_first_admissions(t.admissions, t.patients)


def cohort_attrition(spark: SparkSession, source: str) -> DataFrame:
    """First admissions left after each exclusion rule, in rule order."""
    t = ClinicalTables(spark, source)
    return ops.cohort_attrition(t.admissions, t.patients)


def admission_demographics(spark: SparkSession, source: str) -> DataFrame:
    """Gender flag, age and ethnicity indicators of every charted admission."""
    t = ClinicalTables(spark, source)
    return ops.admission_demographics(t.admissions, t.patients)


def outcome_labels(spark: SparkSession, source: str) -> DataFrame:
    """30-day readmission, 30-day mortality and prolonged-stay labels of eligible first admissions."""
    t = ClinicalTables(spark, source)
    return ops.outcome_labels(t.admissions, t.patients)


def nth_admission(spark: SparkSession, source: str, n: int = 2) -> DataFrame:
    """Each patient's n-th charted admission (default the second)."""
    return ops.nth_admission(ClinicalTables(spark, source).admissions, n)


def readmission_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Hours from each charted discharge to the same patient's next charted admission."""
    return ops.readmission_gaps(ClinicalTables(spark, source).admissions)


def cohort_membership(spark: SparkSession, source: str) -> DataFrame:
    """For each requested id: how often listed, known patient, eligible, and its admission."""
    t = ClinicalTables(spark, source)
    eligible = ops.cohort_first_admissions(t.admissions, t.patients)
    return ops.cohort_membership(t.cohort, t.patients, eligible)


def label_rates_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Cohort size and label rates by ethnicity group and gender."""
    t = ClinicalTables(spark, source)
    return ops.label_rates_by_group(t.admissions, t.patients)
