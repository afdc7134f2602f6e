import tempfile

from pyspark.sql import functions as F

from cohortspark.config import LABELS
from cohortspark.operators import models
from cohortspark.operators.features import build_feature_table, features_by_window
from cohortspark.plans import windows
from cohortspark.sources.tables import ClinicalTables
from tests.support import spark_rows


def test_shorter_windows_hold_only_their_own_events(spark, odd):
    tables = ClinicalTables(spark, odd)
    found = features_by_window(tables, (6, 42))
    assert sorted(spark_rows(found[42]), key=repr) == sorted(spark_rows(build_feature_table(tables)), key=repr)
    alone = features_by_window(tables, (6,))[6]
    assert sorted(spark_rows(found[6]), key=repr) == sorted(spark_rows(alone), key=repr)


def test_windows_are_compared_on_the_same_patients(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "GRIDS", {"boosted_trees": [{"max_depth": 2, "column_share": 1.0, "rounds": 3}]})
    path = tempfile.mkdtemp(prefix="windows-") + "/results"
    found = windows.compare_observation_windows(spark, sf001, path, windows=(12, 42), folds=2).toPandas()
    assert sorted(zip(found.window_hours, found.label)) == sorted((h, label) for h in (12, 42) for label in LABELS)
    assert found.n_test.nunique() == 1 and (found.groupby("label").positives.nunique() == 1).all()
    assert found.f1.between(0, 1).all() and found.roc_auc.dropna().between(0, 1).all()
    short, long = (found[found.window_hours == h].missing_share.max() for h in (12, 42))
    assert 0 <= long <= short <= 1
    assert spark.read.parquet(path).where(F.col("best_params").isNull()).count() == 0
