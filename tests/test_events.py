import pytest

from cohortspark.plans import events as jobs
from cohortspark.plans import events_sql as sql
from tests.support import assert_matches_sql, run_sql

CASES = [
    (jobs.item_dictionary, sql.ITEM_DICTIONARY_SQL),
    (jobs.first_lab_values, sql.FIRST_LAB_VALUES_SQL),
    (jobs.vital_window_stats, sql.VITAL_WINDOW_STATS_SQL),
    (jobs.first_weight, sql.FIRST_WEIGHT_SQL),
    (jobs.medication_counts, sql.MEDICATION_COUNTS_SQL),
    (jobs.note_texts, sql.NOTE_TEXTS_SQL),
    (jobs.latest_note_per_category, sql.LATEST_NOTE_PER_CATEGORY_SQL),
    (jobs.window_measurements, sql.WINDOW_MEASUREMENTS_SQL),
    (jobs.prolonged_stay_vitals, sql.PROLONGED_STAY_VITALS_SQL),
    (jobs.labs_vitals_coverage, sql.LABS_VITALS_COVERAGE_SQL),
    (jobs.out_of_range_events, sql.OUT_OF_RANGE_EVENTS_SQL),
    (jobs.ingest_clinical_events, sql.INGEST_CLINICAL_EVENTS_SQL),
    (jobs.feature_table, sql.FEATURE_TABLE_SQL),
    (jobs.class_weights, sql.CLASS_WEIGHTS_SQL),
    (jobs.feature_missingness, sql.FEATURE_MISSINGNESS_SQL),
    (jobs.check_population_drift, sql.CHECK_POPULATION_DRIFT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_jobs_match_reference_sql(spark, request, folder, job, query):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, query)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_median_is_an_observed_value_near_the_middle(spark, request, folder):
    source = request.getfixturevalue(folder)
    got = {r.hadm_id: r.asDict() for r in jobs.vital_window_medians(spark, source).collect()}
    vals = run_sql(source, f"WITH {sql.EVENTS_CTE} SELECT hadm_id, feature, list(valuenum ORDER BY valuenum) AS v "
                           "FROM vitals_w WHERE feature <> 'weight' GROUP BY ALL")
    assert set(got) == set(vals.hadm_id)
    for rec in vals.itertuples():
        v = list(rec.v)
        m = got[rec.hadm_id][f"{rec.feature}_median"]
        n = len(v)
        ranks = [i + 1 for i, x in enumerate(v) if x == m]
        target = -(-n // 2)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = {r.hadm_id: (r.meds_count, r.meds_unique_count) for r in jobs.medication_counts(spark, source).collect()}
    approx = {r.hadm_id: (r.meds_count, r.meds_unique_approx)
              for r in jobs.approx_medication_distinct(spark, source).collect()}
    assert set(exact) == set(approx)
    for k, (n, u) in exact.items():
        assert approx[k][0] == n
        assert abs(approx[k][1] - u) <= -(-u * 5 // 100)
