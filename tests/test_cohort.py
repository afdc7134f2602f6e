import datetime as dt

import pytest

from cohortspark.operators import cohort as ops
from cohortspark.plans import cohort as jobs
from cohortspark.plans import cohort_sql as sql
from tests.support import assert_matches_sql

CASES = [
    (jobs.cohort_first_admissions, sql.COHORT_FIRST_ADMISSIONS_SQL),
    (jobs.cohort_attrition, sql.COHORT_ATTRITION_SQL),
    (jobs.admission_demographics, sql.ADMISSION_DEMOGRAPHICS_SQL),
    (jobs.outcome_labels, sql.OUTCOME_LABELS_SQL),
    (jobs.nth_admission, sql.NTH_ADMISSION_SQL),
    (jobs.readmission_gaps, sql.READMISSION_GAPS_SQL),
    (jobs.cohort_membership, sql.COHORT_MEMBERSHIP_SQL),
    (jobs.label_rates_by_group, sql.LABEL_RATES_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cohort_jobs_match_reference_sql(spark, request, folder, job, query):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, query)


def T(s):
    return dt.datetime.fromisoformat(s)


def admissions_df(spark, rows):
    return spark.createDataFrame(
        [(h, s, T(a), T(d), "E", "L", None, eth, None, c) for h, s, a, d, eth, c in rows],
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, admission_type string,"
        " admission_location string, edregtime timestamp_ntz, ethnicity string, diagnosis string,"
        " has_chartevents_data int",
    )


def patients_df(spark, rows):
    return spark.createDataFrame(
        [(s, g, T(b), T(d) if d else None, 1 if d else 0) for s, g, b, d in rows],
        "subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz, expire_flag int",
    )


def test_boundary_rules(spark):
    adm = admissions_df(spark, [
        # 24 h exactly: dropped; 24 h + 1 s: kept only if observable (death after 48 h)
        (1, 1, "2110-01-01 00:00:00", "2110-01-02 00:00:00", "WHITE", 1),
        (2, 2, "2110-01-01 00:00:00", "2110-01-02 00:00:01", "WHITE", 1),
        # death exactly at 48 h: dropped; at 48 h + 1 s: kept
        (3, 3, "2110-01-01 00:00:00", "2110-01-05 00:00:00", "WHITE", 1),
        (4, 4, "2110-01-01 00:00:00", "2110-01-05 00:00:00", "WHITE", 1),
        # first stay is short, second is long: patient excluded
        (5, 5, "2110-01-01 00:00:00", "2110-01-01 10:00:00", "WHITE", 1),
        (6, 5, "2110-02-01 00:00:00", "2110-02-10 00:00:00", "WHITE", 1),
        # uncharted earlier stay never counts
        (7, 6, "2109-01-01 00:00:00", "2109-02-01 00:00:00", "WHITE", 0),
        (8, 6, "2110-01-01 00:00:00", "2110-01-08 00:00:00", "WHITE", 1),
        # 30 h stay, alive: dropped
        (9, 7, "2110-01-01 00:00:00", "2110-01-02 06:00:00", "WHITE", 1),
    ])
    pat = patients_df(spark, [
        (1, "M", "2050-01-01", None),
        (2, "M", "2050-01-01", "2110-03-01"),
        (3, "F", "2050-01-01", "2110-01-03"),
        (4, "F", "2050-01-01", "2110-01-03 00:00:01"),
        (5, "M", "2050-01-01", None),
        (6, "M", "2050-01-01", None),
        (7, "M", "2050-01-01", None),
    ])
    got = {r.hadm_id for r in ops.cohort_first_admissions(adm, pat).collect()}
    assert got == {2, 4, 8}


def test_age_on_leap_birthday(spark):
    adm = admissions_df(spark, [
        (1, 1, "2021-02-28 12:00:00", "2021-03-10 00:00:00", None, 1),
        (2, 2, "2021-03-01 12:00:00", "2021-03-10 00:00:00", None, 1),
    ])
    pat = patients_df(spark, [(1, "M", "2000-02-29", None), (2, "m", "2000-02-29", None)])
    got = {r.hadm_id: (r.age, r.gender, r.ethnicity_group, r.eth_other)
           for r in ops.admission_demographics(adm, pat).collect()}
    assert got == {1: (20, 1, "other", 1), 2: (21, 0, "other", 1)}


def test_ethnicity_groups(spark):
    texts = ["LATINO", "UNKNOWN", "SOUTH ASIAN", None, " WHITE", "White - Russian", "ASIAN - KOREAN"]
    adm = admissions_df(spark, [(i, i, "2110-01-01 00:00:00", "2110-01-05 00:00:00", e, 1)
                                for i, e in enumerate(texts)])
    pat = patients_df(spark, [(i, "F", "2050-01-01", None) for i in range(len(texts))])
    got = {r.hadm_id: r.ethnicity_group for r in ops.admission_demographics(adm, pat).collect()}
    assert [got[i] for i in range(len(texts))] == [
        "hispanic", "other", "south asian", "other", " white", "white", "asian"]


def test_labels_boundaries(spark):
    adm = admissions_df(spark, [
        (1, 1, "2110-01-01 00:00:00", "2110-01-07 23:59:00", None, 1),
        (2, 1, "2110-02-06 23:59:00", "2110-02-10 00:00:00", None, 1),
        (3, 2, "2110-01-01 00:00:00", "2110-01-08 00:00:00", None, 1),
        (4, 2, "2110-02-07 00:00:01", "2110-02-10 00:00:00", None, 1),
    ])
    pat = patients_df(spark, [(1, "M", "2050-01-01", None), (2, "M", "2050-01-01", "2110-02-07")])
    got = {r.hadm_id: (r.readmission_target, r.mort_target, r.prolonged_stay_target)
           for r in ops.outcome_labels(adm, pat).collect()}
    assert got == {1: (1, 0, 0), 3: (0, 1, 1)}
