"""Reference SQL (DuckDB dialect) for the evaluation jobs on stand-in scores."""

from cohortspark.plans.events_sql import FEATURE_TABLE_CTE

# Feature-table rows scored by age: label mort_target, score min(1, age / 100), threshold 0.5.
SCORED_CTE = f"""{FEATURE_TABLE_CTE},
scored AS (
  SELECT hadm_id, subject_id, gender, mort_target AS label, least(1.0, CAST(age AS DOUBLE) / 100.0) AS score,
         CAST(least(1.0, CAST(age AS DOUBLE) / 100.0) >= 0.5 AS INTEGER) AS predicted
  FROM feature_table
),
totals AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM scored),
by_score AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
),
cum AS (
  SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
         row_number() OVER (ORDER BY score DESC) AS pt
  FROM by_score
)"""

METRICS_SELECT = """
  count(*) AS n,
  count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
  count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
  count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn"""

RATIOS_SELECT = """
  coalesce((tp + tn) * 1.0 / nullif(n, 0), 0) AS accuracy,
  coalesce(tp * 1.0 / nullif(tp + fp, 0), 0) AS precision,
  coalesce(tp * 1.0 / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CLASSIFICATION_METRICS_SQL = f"""WITH {SCORED_CTE},
m AS (SELECT {METRICS_SELECT} FROM scored)
SELECT n, tp, fp, tn, fn, {RATIOS_SELECT} FROM m
"""

CLASSIFICATION_METRICS_BY_GROUP_SQL = f"""WITH {SCORED_CTE},
groups AS (
  SELECT s.*, g.grp AS ethnicity_group FROM scored s JOIN (
    SELECT hadm_id, CASE
      WHEN e IS NULL THEN 'other'
      WHEN starts_with(e, 'white') THEN 'white'
      WHEN starts_with(e, 'black') THEN 'black'
      WHEN starts_with(e, 'hisp') OR starts_with(e, 'latin') THEN 'hispanic'
      WHEN starts_with(e, 'asia') THEN 'asian'
      WHEN NOT (contains(e, 'white') OR contains(e, 'black') OR contains(e, 'hispanic') OR contains(e, 'asian'))
        THEN 'other'
      ELSE e END AS grp
    FROM (SELECT hadm_id, lower(ethnicity) AS e FROM admissions)) g ON g.hadm_id = s.hadm_id
),
m AS (SELECT ethnicity_group, gender, {METRICS_SELECT} FROM groups GROUP BY ethnicity_group, gender)
SELECT ethnicity_group, gender, n, {RATIOS_SELECT} FROM m
"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTE}
SELECT CAST(l AS INTEGER) AS label, CAST(p AS INTEGER) AS predicted,
  (SELECT count(*) FROM scored WHERE label = l AND predicted = p) AS rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(l, p)
"""

ROC_CURVE_SQL = f"""WITH {SCORED_CTE}
SELECT 0 AS point, NULL::DOUBLE AS threshold,
  CASE WHEN N = 0 THEN NULL ELSE 0.0 END AS fpr, CASE WHEN P = 0 THEN NULL ELSE 0.0 END AS tpr FROM totals
UNION ALL
SELECT CAST(pt AS INTEGER), score, cn * 1.0 / nullif(N, 0), cp * 1.0 / nullif(P, 0) FROM cum, totals
"""

PR_CURVE_SQL = f"""WITH {SCORED_CTE}
SELECT 0 AS point, NULL::DOUBLE AS threshold, 1.0 AS precision, 0.0 AS recall
UNION ALL
SELECT CAST(pt AS INTEGER), score, cp * 1.0 / (cp + cn), cp * 1.0 / nullif(P, 0) FROM cum, totals
"""

ROC_AUC_SQL = f"""WITH {SCORED_CTE}
SELECT (SELECT sum(neg * (2 * cp - pos)) FROM cum) / nullif(2.0 * P * N, 0) AS auc,
       P AS positives, N AS negatives
FROM totals
"""

RELIABILITY_CURVE_SQL = f"""WITH {SCORED_CTE},
b AS (
  SELECT *, CAST(1 + (score > 0.1)::INT + (score > 0.2)::INT + (score > 0.3)::INT + (score > 0.4)::INT
                 + (score > 0.5)::INT + (score > 0.6)::INT + (score > 0.7)::INT + (score > 0.8)::INT
                 + (score > 0.9)::INT AS INTEGER) AS bin
  FROM scored
)
SELECT bin, avg(score) AS mean_score, avg(label) AS positive_share, count(*) AS rows FROM b GROUP BY bin
"""

PROBABILITY_HISTOGRAM_SQL = f"""WITH {FEATURE_TABLE_CTE},
probs AS (
  SELECT 'mortality_proba' AS column_name, least(1.0, CAST(age AS DOUBLE) / 100.0) AS p FROM feature_table
  UNION ALL SELECT 'prolonged_LOS_proba', least(1.0, meds_count / 50.0) FROM feature_table
  UNION ALL SELECT 'readmission_proba', 0.5 FROM feature_table
),
b AS (
  SELECT column_name, CAST((p >= 0.1)::INT + (p >= 0.2)::INT + (p >= 0.3)::INT + (p >= 0.4)::INT + (p >= 0.5)::INT
         + (p >= 0.6)::INT + (p >= 0.7)::INT + (p >= 0.8)::INT + (p >= 0.9)::INT AS INTEGER) AS bin
  FROM probs WHERE p IS NOT NULL
),
frame AS (
  SELECT c.column_name, CAST(b.bin AS INTEGER) AS bin
  FROM (VALUES ('mortality_proba'), ('prolonged_LOS_proba'), ('readmission_proba')) c(column_name),
       range(10) b(bin)
)
SELECT f.column_name, f.bin, count(b.bin) AS rows
FROM frame f LEFT JOIN b ON b.column_name = f.column_name AND b.bin = f.bin
GROUP BY f.column_name, f.bin
"""
