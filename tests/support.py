"""Helpers shared by the tests: DuckDB reference runs and frame comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

CLINICAL_TABLES = [
    "patients", "admissions", "chartevents", "labevents", "noteevents", "prescriptions",
    "cohort", "lab_items", "vital_items", "word_vectors",
]


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in CLINICAL_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(source: str, sql: str) -> pd.DataFrame:
    return duck(source).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_datetime64()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    pdf = pd.DataFrame([r.asDict() for r in df.select(*columns).collect()], columns=columns)
    return rows(pdf, columns)


def assert_same_rows(df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    got = sorted(spark_rows(df, columns), key=repr)
    exp = sorted(rows(expected, columns), key=repr)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"


def assert_matches_sql(df, source: str, sql: str, columns: list[str] | None = None) -> None:
    assert_same_rows(df, run_sql(source, sql), columns or df.columns)
