"""cohortspark: clinical cohort analytics and risk scoring on Spark.

From hospital tables (patients, admissions, lab results, charted vital
signs, prescriptions and notes) the library selects a cohort of first
admissions, builds time-windowed numeric and text features, derives
mortality, readmission and prolonged-stay labels, and then imputes, scales,
vectorises, trains, calibrates, evaluates, explains and batch-scores
classifiers.  Every step is a DataFrame operator, so the work is planned by
Catalyst and runs on the cluster.
"""

__version__ = "0.1.0"
