"""Checks of raw events on hand-made rows."""

import pytest

from cohortspark.operators.quality import event_status

EVENTS = "row_id long, hadm_id long, itemid int, valuenum double, error int"


@pytest.fixture
def statuses(spark):
    admissions = spark.createDataFrame([(7,), (7,), (8,), (None,)], "hadm_id long")
    items = spark.createDataFrame([(10, 1.0, 5.0)], "itemid int, min double, max double")
    return lambda rows: event_status(spark.createDataFrame(rows, EVENTS), admissions, items, "chartevents", True)


def test_each_event_has_its_first_failing_check(statuses):
    rows = {
        (1, 7, 10, 5.0, None): "ok",
        (2, 8, 10, 1.0, 0): "ok",
        (8, None, 10, 2.0, None): "no_admission",  # its row_id is the number of an admission
        (3, None, 11, None, 1): "no_admission",
        (None, None, 10, 2.0, None): "no_admission",
        (4, 9, 10, 2.0, None): "no_admission",
        (5, 7, 11, None, 1): "charting_error",
        (6, 7, 11, None, 0): "no_value",
        (9, 7, 11, 2.0, None): "unknown_item",
        (10, 7, None, 2.0, None): "unknown_item",
        (11, 7, 10, 5.1, None): "out_of_range",
    }
    found = statuses([*rows, *rows]).collect()  # repeated rows are each kept
    want = [(*row, status, "chartevents") for row, status in rows.items()] * 2
    columns = ("row_id", "hadm_id", "itemid", "valuenum", "error", "status", "source_table")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=repr) == sorted(want, key=repr)


def test_events_are_read_once(spark, tmp_path):
    spark.createDataFrame([(1, 7, 10, 5.0, None)], EVENTS).write.parquet(f"{tmp_path}/events")
    none = spark.createDataFrame([], "hadm_id long, itemid int, min double, max double")
    found = event_status(spark.read.parquet(f"{tmp_path}/events"), none, none, "chartevents", True)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
