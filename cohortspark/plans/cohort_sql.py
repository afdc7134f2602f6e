"""Reference SQL (DuckDB dialect) for the cohort jobs.

Tables are registered as views under their own names.
"""

# Age in completed calendar years at admission; 0 before birth.
AGE_SQL = """CASE WHEN a.admittime < p.dob THEN 0 ELSE
  year(a.admittime) - year(p.dob)
  - CASE WHEN month(a.admittime) < month(p.dob)
          OR (month(a.admittime) = month(p.dob) AND day(a.admittime) < day(p.dob))
         THEN 1 ELSE 0 END END"""

# Ranked charted admissions and each patient's first one with its rule inputs.
FIRST_ADMISSIONS_CTE = f"""
ranked AS (
  SELECT subject_id, hadm_id, admittime, dischtime, ethnicity,
         row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS rn
  FROM admissions WHERE has_chartevents_data = 1
),
firsts AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.ethnicity, p.gender, p.dob, p.dod,
         CAST({AGE_SQL} AS INTEGER) AS age,
         CAST(trunc(date_diff('microsecond', a.admittime, a.dischtime) / 3600000000.0) AS BIGINT) AS stay_hours,
         (SELECT s.admittime FROM ranked s WHERE s.subject_id = a.subject_id AND s.rn = 2) AS admittime_second
  FROM ranked a JOIN patients p ON p.subject_id = a.subject_id
  WHERE a.rn = 1
),
flags AS (
  SELECT *,
    dischtime > admittime + INTERVAL 24 HOUR AS r_stay,
    (dod IS NULL OR dod > admittime + INTERVAL 48 HOUR) AS r_death,
    coalesce(dischtime >= admittime + INTERVAL 48 HOUR OR dod >= admittime + INTERVAL 48 HOUR, false) AS r_obs,
    age > 0 AS r_age
  FROM firsts
),
eligible AS (
  SELECT * FROM flags WHERE r_stay AND r_death AND r_obs AND r_age
)"""

COHORT_FIRST_ADMISSIONS_SQL = f"""
WITH {FIRST_ADMISSIONS_CTE}
SELECT subject_id, hadm_id, admittime, dischtime, dob, dod, age, stay_hours FROM eligible
"""

COHORT_ATTRITION_SQL = f"""
WITH {FIRST_ADMISSIONS_CTE}
SELECT * FROM (
  SELECT 1 AS step, 'first_admission' AS rule, count(*) AS admissions FROM flags
  UNION ALL SELECT 2, 'stay_over_24h', count(*) FILTER (WHERE r_stay) FROM flags
  UNION ALL SELECT 3, 'no_death_within_48h', count(*) FILTER (WHERE r_stay AND r_death) FROM flags
  UNION ALL SELECT 4, 'observable_at_48h', count(*) FILTER (WHERE r_stay AND r_death AND r_obs) FROM flags
  UNION ALL SELECT 5, 'age_above_0', count(*) FILTER (WHERE r_stay AND r_death AND r_obs AND r_age) FROM flags
) ORDER BY step
"""

# Ethnicity group of a lower-cased text column named e.
ETHNICITY_GROUP_SQL = """CASE
  WHEN e IS NULL THEN 'other'
  WHEN starts_with(e, 'white') THEN 'white'
  WHEN starts_with(e, 'black') THEN 'black'
  WHEN starts_with(e, 'hisp') OR starts_with(e, 'latin') THEN 'hispanic'
  WHEN starts_with(e, 'asia') THEN 'asian'
  WHEN NOT (contains(e, 'white') OR contains(e, 'black') OR contains(e, 'hispanic') OR contains(e, 'asian')) THEN 'other'
  ELSE e END"""

ADMISSION_DEMOGRAPHICS_SQL = f"""
WITH base AS (
  SELECT a.subject_id, a.hadm_id,
         CAST(CASE WHEN p.gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender,
         CAST({AGE_SQL} AS INTEGER) AS age,
         lower(a.ethnicity) AS e
  FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
  WHERE a.has_chartevents_data = 1
), g AS (SELECT subject_id, hadm_id, gender, age, {ETHNICITY_GROUP_SQL} AS ethnicity_group FROM base)
SELECT subject_id, hadm_id, gender, age, ethnicity_group,
  CAST(ethnicity_group = 'asian' AS INTEGER) AS eth_asian,
  CAST(ethnicity_group = 'black' AS INTEGER) AS eth_black,
  CAST(ethnicity_group = 'hispanic' AS INTEGER) AS eth_hispanic,
  CAST(ethnicity_group = 'other' AS INTEGER) AS eth_other,
  CAST(ethnicity_group = 'white' AS INTEGER) AS eth_white
FROM g
"""

# The three labels of eligible first admissions.
LABELS_SQL = """
  CAST(coalesce(admittime_second <= dischtime + INTERVAL 30 DAY, false) AS INTEGER) AS readmission_target,
  CAST(coalesce(dod IS NOT NULL AND dod <= dischtime + INTERVAL 30 DAY, false) AS INTEGER) AS mort_target,
  CAST(dischtime >= admittime + INTERVAL 168 HOUR AS INTEGER) AS prolonged_stay_target"""

OUTCOME_LABELS_SQL = f"""
WITH {FIRST_ADMISSIONS_CTE}
SELECT subject_id, hadm_id, admittime_second, {LABELS_SQL} FROM eligible
"""

NTH_ADMISSION_SQL = """
SELECT subject_id, hadm_id, admittime, dischtime, CAST(2 AS INTEGER) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS rn
  FROM admissions WHERE has_chartevents_data = 1
) WHERE rn = 2
"""

READMISSION_GAPS_SQL = """
WITH o AS (
  SELECT subject_id, hadm_id, dischtime,
    lead(hadm_id) OVER w AS next_hadm_id, lead(admittime) OVER w AS next_admittime
  FROM admissions WHERE has_chartevents_data = 1
  WINDOW w AS (PARTITION BY subject_id ORDER BY admittime, hadm_id)
)
SELECT subject_id, hadm_id, next_hadm_id,
  date_diff('microsecond', dischtime, next_admittime) / 3600000000.0 AS gap_hours,
  CAST(next_admittime <= dischtime + INTERVAL 30 DAY AS INTEGER) AS within_30_days
FROM o WHERE next_hadm_id IS NOT NULL
"""

COHORT_MEMBERSHIP_SQL = f"""
WITH {FIRST_ADMISSIONS_CTE},
listed AS (SELECT subject_id, count(*) AS times_listed FROM cohort WHERE subject_id IS NOT NULL GROUP BY subject_id)
SELECT l.subject_id, l.times_listed,
  CAST(EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = l.subject_id) AS INTEGER) AS known,
  CAST(e.hadm_id IS NOT NULL AS INTEGER) AS eligible,
  e.hadm_id
FROM listed l LEFT JOIN eligible e ON e.subject_id = l.subject_id
"""

LABEL_RATES_BY_GROUP_SQL = f"""
WITH {FIRST_ADMISSIONS_CTE},
lab AS (
  SELECT CAST(CASE WHEN gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender,
         lower(ethnicity) AS e, {LABELS_SQL}
  FROM eligible
)
SELECT {ETHNICITY_GROUP_SQL} AS ethnicity_group, gender, count(*) AS n,
  avg(mort_target) AS mort_rate, avg(readmission_target) AS readmission_rate,
  avg(prolonged_stay_target) AS prolonged_stay_rate
FROM lab GROUP BY 1, 2
"""
