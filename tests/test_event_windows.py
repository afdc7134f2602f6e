"""Event windows on hand-made rows with literal expected values."""

from datetime import datetime, timedelta

import pytest

from cohortspark.operators import events

ADMITTED = datetime(2120, 3, 1, 10, 30)
LAB = "row_id long, subject_id long, hadm_id long, itemid int, charttime timestamp_ntz, valuenum double"


@pytest.fixture
def admissions(spark):
    return spark.createDataFrame([(7, 1, ADMITTED)], "hadm_id long, subject_id long, admittime timestamp_ntz")


def at(**after):
    return ADMITTED + timedelta(**after)


def dictionary(spark, *items):
    return spark.createDataFrame(items, "itemid int, feature string, min double, max double")


def test_lab_window_has_both_edges_and_first_valid_value_wins(spark, admissions):
    items = dictionary(spark, (10, "sodium", 100.0, 200.0), (11, "glucose", 0.0, 500.0), (90_000, "lactate", 0.0, 10.0))
    rows = [
        (1, 1, 7, 10, at(microseconds=-1), 110.0),  # before admission
        (2, 1, 7, 10, at(hours=0), 999.0),  # out of range
        (9, 1, 7, 10, at(hours=1), 141.0),
        (3, 1, 7, 10, at(hours=1), 140.0),  # same time, smaller row_id
        (4, 1, 7, 10, at(hours=2), 150.0),
        (5, 1, 7, 11, at(hours=42), 90.0),
        (6, 1, 7, 11, at(hours=42, microseconds=1), 91.0),  # past the window
        (7, 1, None, 11, at(hours=1), 92.0),
        (8, 1, 7, 12, at(hours=1), 93.0),  # no dictionary item
        (10, 1, 7, 90_000, at(hours=3, microseconds=2), 2.0),
        (11, 1, 7, 90_000, at(hours=3, microseconds=1), 3.0),
    ]
    found = events.window_labs(spark.createDataFrame(rows, LAB), items, admissions)
    assert sorted(r.row_id for r in found.collect()) == [3, 4, 5, 9, 10, 11]
    first = found.groupBy("hadm_id").agg(*[events.earliest(f) for f in ("sodium", "glucose", "lactate")])
    assert tuple(first.first()) == (7, 140.0, 90.0, 3.0)
    assert "SortAggregate" not in first._jdf.queryExecution().executedPlan().toString()


def test_vitals_drop_errors_and_convert_fahrenheit(spark, admissions):
    items = dictionary(spark, (20, "tempf", 80.0, 110.0), (21, "heartrate", 0.0, 300.0))
    rows = [(1, 1, 7, 20, at(hours=1), 98.6, None), (2, 1, 7, 21, at(hours=1), 80.0, 0), (3, 1, 7, 21, at(hours=2), 81.0, 1)]
    found = events.window_vitals(spark.createDataFrame(rows, LAB + ", error int"), items, admissions).collect()
    assert sorted((r.row_id, r.feature, round(r.valuenum, 6)) for r in found) == [(1, "tempc", 37.0), (2, "heartrate", 80.0)]
