"""Reference SQL (DuckDB dialect) for the event-window and feature-table jobs."""

from cohortspark.config import LAB_FEATURES, MODEL_FEATURES, SEED, TEST_SHARE, VITAL_FEATURES, VITAL_STAT_COLUMNS
from cohortspark.plans.cohort_sql import ETHNICITY_GROUP_SQL, FIRST_ADMISSIONS_CTE, LABELS_SQL

ITEM_DICTIONARY_SQL = """
SELECT 'lab' AS kind, itemid, trim(measurement_name) AS measurement_name,
       replace(lower(trim(feature_name)), ' ', '_') AS feature, min, max, units FROM lab_items
UNION ALL
SELECT 'vital', itemid, trim(measurement_name), replace(lower(trim(feature_name)), ' ', '_'), min, max, units
FROM vital_items
"""


def window_ctes(adm: str) -> str:
    """Counting lab, vital, medication and note rows of the admissions in CTE ``adm``."""
    return f"""
lab_dict AS (SELECT itemid, replace(lower(trim(feature_name)), ' ', '_') AS feature, min, max FROM lab_items),
vital_dict AS (SELECT itemid, replace(lower(trim(feature_name)), ' ', '_') AS feature, min, max FROM vital_items),
labs_w AS (
  SELECT l.row_id, e.subject_id, e.hadm_id, e.admittime, l.charttime, l.valuenum, d.feature
  FROM labevents l JOIN lab_dict d ON d.itemid = l.itemid
  JOIN {adm} e ON e.hadm_id = l.hadm_id AND e.subject_id = l.subject_id
  WHERE l.valuenum IS NOT NULL AND NOT isnan(l.valuenum) AND l.valuenum BETWEEN d.min AND d.max
    AND l.charttime BETWEEN e.admittime AND e.admittime + INTERVAL 42 HOUR
),
vitals_w AS (
  SELECT c.row_id, e.subject_id, e.hadm_id, e.admittime, c.charttime,
    CASE WHEN d.feature = 'tempf' THEN (c.valuenum - 32.0) * 5.0 / 9.0 ELSE c.valuenum END AS valuenum,
    CASE WHEN d.feature = 'tempf' THEN 'tempc' ELSE d.feature END AS feature
  FROM chartevents c JOIN vital_dict d ON d.itemid = c.itemid
  JOIN {adm} e ON e.hadm_id = c.hadm_id AND e.subject_id = c.subject_id
  WHERE c.valuenum IS NOT NULL AND NOT isnan(c.valuenum) AND c.valuenum BETWEEN d.min AND d.max
    AND c.error IS DISTINCT FROM 1
    AND c.charttime BETWEEN e.admittime AND e.admittime + INTERVAL 42 HOUR
),
lab_first AS (
  SELECT subject_id, hadm_id, {", ".join(f"max(valuenum) FILTER (WHERE feature = '{f}') AS {f}" for f in LAB_FEATURES)}
  FROM (SELECT *, row_number() OVER (PARTITION BY hadm_id, feature ORDER BY charttime, row_id) AS rn FROM labs_w)
  WHERE rn = 1 GROUP BY subject_id, hadm_id
),
vital_stats AS (
  SELECT subject_id, hadm_id,
    {", ".join(f"max(valuenum) FILTER (WHERE feature = '{f}') AS {f}_max" for f in VITAL_FEATURES)},
    {", ".join(f"min(valuenum) FILTER (WHERE feature = '{f}') AS {f}_min" for f in VITAL_FEATURES)},
    {", ".join(f"avg(valuenum) FILTER (WHERE feature = '{f}') AS {f}_mean" for f in VITAL_FEATURES)}
  FROM vitals_w WHERE feature <> 'weight' GROUP BY subject_id, hadm_id
),
weight_first AS (
  SELECT subject_id, hadm_id, valuenum AS weight FROM (
    SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY charttime, row_id) AS rn
    FROM vitals_w WHERE feature = 'weight') WHERE rn = 1
),
meds AS (
  SELECT e.subject_id, e.hadm_id, count(*) AS meds_count, count(DISTINCT r.drug) AS meds_unique_count
  FROM prescriptions r JOIN {adm} e ON e.hadm_id = r.hadm_id
  WHERE r.startdate IS NOT NULL AND r.startdate <= e.admittime + INTERVAL 42 HOUR
  GROUP BY e.subject_id, e.hadm_id
),
notes_w AS (
  SELECT n.row_id, e.subject_id, e.hadm_id, n.charttime, n.category, n.text
  FROM noteevents n JOIN {adm} e ON e.hadm_id = n.hadm_id
  WHERE n.charttime IS NOT NULL AND n.charttime <= e.admittime + INTERVAL 42 HOUR
    AND n.subject_id IN (SELECT subject_id FROM patients)
),
latest_notes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY hadm_id, category ORDER BY charttime DESC, row_id) AS rn FROM notes_w)
  WHERE rn = 1
),
note_texts AS (
  SELECT k.subject_id, k.hadm_id,
    CASE WHEN f.nur IS NULL AND f.oth IS NULL THEN NULL ELSE concat_ws(' ', f.nur, f.oth) END AS first_notes,
    a.all_notes
  FROM (SELECT DISTINCT subject_id, hadm_id FROM notes_w) k
  LEFT JOIN (SELECT hadm_id, max(text) FILTER (WHERE category = 'Nursing') AS nur,
                    max(text) FILTER (WHERE category = 'Nursing/other') AS oth
             FROM latest_notes GROUP BY hadm_id) f ON f.hadm_id = k.hadm_id
  LEFT JOIN (SELECT hadm_id, string_agg(text, ' ' ORDER BY charttime, row_id) AS all_notes
             FROM notes_w WHERE category IN ('Nursing', 'Nursing/other', 'Physician') GROUP BY hadm_id) a
    ON a.hadm_id = k.hadm_id
)"""


EVENTS_CTE = f"{FIRST_ADMISSIONS_CTE},{window_ctes('eligible')}"

FIRST_LAB_VALUES_SQL = f"WITH {EVENTS_CTE}\nSELECT * FROM lab_first"
VITAL_WINDOW_STATS_SQL = f"WITH {EVENTS_CTE}\nSELECT * FROM vital_stats"
FIRST_WEIGHT_SQL = f"WITH {EVENTS_CTE}\nSELECT * FROM weight_first"
MEDICATION_COUNTS_SQL = f"WITH {EVENTS_CTE}\nSELECT * FROM meds"
NOTE_TEXTS_SQL = f"WITH {EVENTS_CTE}\nSELECT * FROM note_texts"
LATEST_NOTE_PER_CATEGORY_SQL = (
    f"WITH {EVENTS_CTE}\nSELECT hadm_id, category, row_id, charttime, text FROM latest_notes"
)
WINDOW_MEASUREMENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT 'lab' AS kind, row_id, hadm_id, feature, charttime,
       date_diff('microsecond', admittime, charttime) / 3600000000.0 AS hours, valuenum AS value FROM labs_w
UNION ALL
SELECT 'vital', row_id, hadm_id, feature, charttime,
       date_diff('microsecond', admittime, charttime) / 3600000000.0, valuenum FROM vitals_w
"""
PROLONGED_STAY_VITALS_SQL = f"""WITH {EVENTS_CTE}
SELECT v.*, CAST(e.dischtime >= e.admittime + INTERVAL 168 HOUR AS INTEGER) AS prolonged_stay_target
FROM vital_stats v JOIN eligible e ON e.hadm_id = v.hadm_id
"""
LABS_VITALS_COVERAGE_SQL = f"""WITH {EVENTS_CTE}
SELECT
  CAST(e.hadm_id IN (SELECT hadm_id FROM lab_first) AS INTEGER) AS has_labs,
  CAST(e.hadm_id IN (SELECT hadm_id FROM vital_stats UNION SELECT hadm_id FROM weight_first) AS INTEGER) AS has_vitals,
  CAST(e.hadm_id IN (SELECT hadm_id FROM meds) AS INTEGER) AS has_meds,
  CAST(e.hadm_id IN (SELECT hadm_id FROM note_texts WHERE all_notes IS NOT NULL) AS INTEGER) AS has_notes,
  count(*) AS admissions
FROM eligible e GROUP BY ALL
"""

OUT_OF_RANGE_EVENTS_SQL = """
SELECT src AS source_table, itemid, feature_name, count(*) AS rows,
  count(*) FILTER (WHERE v IS NULL) AS no_value,
  count(*) FILTER (WHERE v < min) AS below,
  count(*) FILTER (WHERE v > max) AS above,
  count(*) FILTER (WHERE v BETWEEN min AND max) AS valid
FROM (
  SELECT 'labevents' AS src, l.itemid, d.feature_name, d.min, d.max,
         CASE WHEN isnan(l.valuenum) THEN NULL ELSE l.valuenum END AS v
  FROM labevents l JOIN lab_items d ON d.itemid = l.itemid
  UNION ALL
  SELECT 'chartevents', c.itemid, d.feature_name, d.min, d.max,
         CASE WHEN isnan(c.valuenum) THEN NULL ELSE c.valuenum END
  FROM chartevents c JOIN vital_items d ON d.itemid = c.itemid
) GROUP BY ALL
"""

INGEST_CLINICAL_EVENTS_SQL = """
WITH ev AS (
  SELECT 'labevents' AS source_table, l.row_id, l.hadm_id, l.itemid, NULL::INTEGER AS error,
         CASE WHEN isnan(l.valuenum) THEN NULL ELSE l.valuenum END AS v, d.min, d.max, d.itemid AS known
  FROM labevents l LEFT JOIN lab_items d ON d.itemid = l.itemid
  UNION ALL
  SELECT 'chartevents', c.row_id, c.hadm_id, c.itemid, c.error,
         CASE WHEN isnan(c.valuenum) THEN NULL ELSE c.valuenum END, d.min, d.max, d.itemid
  FROM chartevents c LEFT JOIN vital_items d ON d.itemid = c.itemid
)
SELECT source_table, row_id, hadm_id, itemid,
  CASE WHEN hadm_id IS NULL OR hadm_id NOT IN (SELECT hadm_id FROM admissions) THEN 'no_admission'
       WHEN error = 1 THEN 'charting_error'
       WHEN v IS NULL THEN 'no_value'
       WHEN known IS NULL THEN 'unknown_item'
       WHEN NOT (v BETWEEN min AND max) THEN 'out_of_range'
       ELSE 'ok' END AS status
FROM ev
"""


def feature_table_ctes(patients: str) -> str:
    """The feature table of the eligible patients for whom ``patients`` holds."""
    return f"""{FIRST_ADMISSIONS_CTE},
listed AS (SELECT * FROM eligible WHERE {patients}),
{window_ctes('listed')},
feature_table AS (
  SELECT e.subject_id, e.hadm_id,
    CAST(CASE WHEN e.gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender, e.age,
    {", ".join(f"CAST(g.grp = '{x}' AS INTEGER) AS eth_{x}" for x in ["asian", "black", "hispanic", "other", "white"])},
    {", ".join(f"m.{c}" for c in VITAL_STAT_COLUMNS)},
    {", ".join(f"m.{c}" for c in LAB_FEATURES)},
    m.weight, md.meds_count, md.meds_unique_count, nt.first_notes, nt.all_notes,
    {LABELS_SQL}
  FROM listed e
  JOIN (SELECT subject_id, hadm_id, {ETHNICITY_GROUP_SQL} AS grp FROM (SELECT *, lower(ethnicity) AS e FROM listed)) g
    ON g.hadm_id = e.hadm_id
  LEFT JOIN (
    SELECT coalesce(vs.hadm_id, wf.hadm_id) AS hadm_id, {", ".join(f"vs.{c}" for c in VITAL_STAT_COLUMNS)}, wf.weight,
           {", ".join(f"lf.{c}" for c in LAB_FEATURES)}
    FROM vital_stats vs FULL JOIN weight_first wf ON wf.hadm_id = vs.hadm_id
    JOIN lab_first lf ON lf.hadm_id = coalesce(vs.hadm_id, wf.hadm_id)
  ) m ON m.hadm_id = e.hadm_id
  LEFT JOIN meds md ON md.hadm_id = e.hadm_id
  LEFT JOIN note_texts nt ON nt.hadm_id = e.hadm_id
)"""


FEATURE_TABLE_CTE = feature_table_ctes("subject_id IN (SELECT subject_id FROM cohort)")

FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE}\nSELECT * FROM feature_table"

EXPORT_FEATURE_SPLITS_SQL = f"""WITH {FEATURE_TABLE_CTE},
drawn AS (
  SELECT *, row_number() OVER (ORDER BY substr(md5('split:{SEED}:' || hadm_id), 1, 15), hadm_id) AS place, count(*) OVER () AS n
  FROM feature_table
)
SELECT * EXCLUDE (place, n), CASE WHEN place <= ceil({TEST_SHARE} * n) THEN 'test' ELSE 'train' END AS split
FROM drawn"""

CLASS_WEIGHTS_SQL = f"""WITH {FEATURE_TABLE_CTE},
long AS (
  SELECT 'readmission_target' AS label, readmission_target AS y FROM feature_table
  UNION ALL SELECT 'mort_target', mort_target FROM feature_table
  UNION ALL SELECT 'prolonged_stay_target', prolonged_stay_target FROM feature_table
),
classes AS (SELECT l.label, c.class FROM (SELECT DISTINCT label FROM long) l, (VALUES (0), (1)) c(class)),
counts AS (
  SELECT c.label, c.class, count(y) AS n FROM classes c LEFT JOIN long l ON l.label = c.label AND l.y = c.class
  GROUP BY c.label, c.class
)
SELECT label, CAST(class AS INTEGER) AS class, n,
  CASE WHEN n = 0 THEN NULL ELSE (SELECT count(*) FROM feature_table) / (2.0 * n) END AS weight,
  (SELECT CASE WHEN max(n) FILTER (WHERE class = 1) = 0 THEN NULL
          ELSE max(n) FILTER (WHERE class = 0) * 1.0 / max(n) FILTER (WHERE class = 1) END
   FROM counts c2 WHERE c2.label = counts.label) AS neg_pos_ratio
FROM counts
"""

FEATURE_MISSINGNESS_SQL = f"""WITH {FEATURE_TABLE_CTE}
SELECT column_name, n_rows, n_null, CASE WHEN n_rows = 0 THEN NULL ELSE n_null * 1.0 / n_rows END AS null_share FROM (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null FROM feature_table"
      for c in MODEL_FEATURES + ["first_notes", "all_notes"])}
)
"""

CHECK_POPULATION_DRIFT_SQL = f"""WITH {feature_table_ctes("true")},
who AS (SELECT *, subject_id IN (SELECT subject_id FROM cohort WHERE subject_id IS NOT NULL) AS seen FROM feature_table),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, seen, CAST({c} AS DOUBLE) AS v FROM who" for c in MODEL_FEATURES)}),
stats AS (
  SELECT feature, count(v) FILTER (WHERE seen) AS seen_n, count(v) FILTER (WHERE NOT seen) AS unseen_n,
    count(*) FILTER (WHERE seen AND v IS NULL) / nullif(count(*) FILTER (WHERE seen), 0) AS seen_null_share,
    count(*) FILTER (WHERE NOT seen AND v IS NULL) / nullif(count(*) FILTER (WHERE NOT seen), 0) AS unseen_null_share,
    avg(v) FILTER (WHERE seen) AS seen_mean, avg(v) FILTER (WHERE NOT seen) AS unseen_mean
  FROM long GROUP BY feature
),
steps AS (
  SELECT DISTINCT feature,
    count(*) FILTER (WHERE seen) OVER upto AS s, count(*) FILTER (WHERE NOT seen) OVER upto AS u
  FROM long WHERE v IS NOT NULL
  WINDOW upto AS (PARTITION BY feature ORDER BY round(v, 6) RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT t.*, (SELECT max(abs(s / nullif(seen_n, 0) - u / nullif(unseen_n, 0))) FROM steps p WHERE p.feature = t.feature) AS distance
FROM stats t
"""
