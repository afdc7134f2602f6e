"""Exported tables read back as they were."""

import csv
import datetime
import glob

import pytest

from cohortspark.plans import events
from cohortspark.plans import events_sql as sql
from cohortspark.sources.exports import export_table, exported_table
from tests.support import assert_matches_sql

TEXTS = [None, "", " ", " a ", "a\r\nb", "\n", "\r", 'q"x', '"', '""', "back\\", '\\"', "a,b", "é\tü", "null", "#x", "a\n\n,\"\n"]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_odd_values_survive_an_export(spark, tmp_path, fmt):
    time = datetime.datetime(2110, 2, 28, 23, 59, 59, 123456)
    rows = [(k, text, 0.1 * k if k % 3 else None, time if k % 2 else None, "ab"[k % 2]) for k, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, text string, x double, at timestamp_ntz, part string")
    path = str(tmp_path / "out")
    export_table(df, path, fmt, ["part"])
    assert sorted(exported_table(spark, path, df.schema, fmt).collect()) == sorted(df.collect())


def test_other_tools_read_the_csv_files(spark, tmp_path):
    path = str(tmp_path / "out")
    export_table(spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string"), path)
    found = {}
    for name in glob.glob(f"{path}/*.csv"):
        with open(name, newline="", encoding="utf-8") as file:
            found |= {int(row["id"]): row["text"] for row in csv.DictReader(file)}
    assert found == {k: text or "" for k, text in enumerate(TEXTS)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exported_splits_match_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(events.export_feature_splits(spark, source), source, sql.EXPORT_FEATURE_SPLITS_SQL)
