"""Typed scans of the clinical tables.

Every table is read with a declared schema: columns are selected by name and
cast to their declared type, so later operators never depend on what a file
happens to infer.  Measurement columns turn NaN into NULL on read, because
Spark orders NaN above every number and would otherwise let it pass range
checks and win ``max`` aggregates.

Casts that do not change the type are removed by the optimizer, so filters
and column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of each table; timestamps carry no time zone.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "patients": [
        ("subject_id", "bigint"), ("gender", "string"), ("dob", "timestamp_ntz"),
        ("dod", "timestamp_ntz"), ("expire_flag", "int"),
    ],
    "admissions": [
        ("hadm_id", "bigint"), ("subject_id", "bigint"), ("admittime", "timestamp_ntz"),
        ("dischtime", "timestamp_ntz"), ("admission_type", "string"),
        ("admission_location", "string"), ("edregtime", "timestamp_ntz"),
        ("ethnicity", "string"), ("diagnosis", "string"), ("has_chartevents_data", "int"),
    ],
    "chartevents": [
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
        ("itemid", "int"), ("charttime", "timestamp_ntz"), ("storetime", "timestamp_ntz"),
        ("value", "string"), ("valuenum", "double"), ("valueuom", "string"), ("error", "int"),
    ],
    "labevents": [
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
        ("itemid", "int"), ("charttime", "timestamp_ntz"), ("value", "string"),
        ("valuenum", "double"), ("valueuom", "string"), ("flag", "string"),
    ],
    "noteevents": [
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
        ("chartdate", "timestamp_ntz"), ("charttime", "timestamp_ntz"), ("category", "string"),
        ("description", "string"), ("iserror", "int"), ("text", "string"),
    ],
    "prescriptions": [
        ("row_id", "bigint"), ("subject_id", "bigint"), ("hadm_id", "bigint"),
        ("startdate", "timestamp_ntz"), ("enddate", "timestamp_ntz"), ("drug_type", "string"),
        ("drug", "string"), ("route", "string"), ("dose_val_rx", "string"),
    ],
    "cohort": [("subject_id", "bigint")],
    "lab_items": [
        ("itemid", "int"), ("measurement_name", "string"), ("feature_name", "string"),
        ("min", "double"), ("max", "double"), ("units", "string"), ("category", "string"),
    ],
    "vital_items": [
        ("itemid", "int"), ("measurement_name", "string"), ("feature_name", "string"),
        ("min", "double"), ("max", "double"), ("units", "string"),
    ],
    "word_vectors": [("token", "string"), ("token_id", "int"), ("vector", "array<float>")],
    "note_classifier": [("filter_id", "bigint"), ("kernel", "array<double>"), ("bias", "double"), ("output", "array<double>")],
}

# Double columns whose NaN means "no value".
NAN_AS_NULL = {"valuenum", "min", "max"}


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string (for streaming readers)."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def typed_columns(name: str) -> list[Column]:
    cols = []
    for c, t in SCHEMAS[name]:
        col = F.col(c).cast(t)
        if c in NAN_AS_NULL:
            col = F.nanvl(col, F.lit(None).cast("double"))
        cols.append(col.alias(c))
    return cols


def conform(df: DataFrame, name: str) -> DataFrame:
    """Lower-case column names and cast to the declared schema of ``name``."""
    df = df.toDF(*[c.lower() for c in df.columns])
    return df.select(*typed_columns(name))


def table_path(source: str, name: str, fmt: str = "parquet") -> str:
    return f"{source.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table ``<source>/<name>.<fmt>`` (a file or a folder of parts).

    The declared schema is handed to the reader, so no file footer is read
    to infer it, and only the declared columns are ever requested.
    """
    reader = spark.read.format(fmt).schema(ddl(name))
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"')
    df = reader.load(table_path(source, name, fmt))
    nan_cols = [c for c, _ in SCHEMAS[name] if c in NAN_AS_NULL]
    if not nan_cols:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in nan_cols})


def read_cohort(spark: SparkSession, ids: str | Iterable[int] | DataFrame, fmt: str = "csv") -> DataFrame:
    """Requested patient ids as a one-column DataFrame.

    ``ids`` may be a DataFrame with a ``subject_id`` column, a path to a
    headed file with that column, or a Python list of ids (for a handful of
    patients typed in by a caller).  Repeats are kept; operators that take a
    cohort use it as a semi-join, so repeats never multiply rows.
    """
    if isinstance(ids, DataFrame):
        return conform(ids.select("subject_id"), "cohort")
    if isinstance(ids, str):
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(header=True)
        return conform(reader.load(ids).select("subject_id"), "cohort")
    rows = [(int(i),) for i in ids]
    return spark.createDataFrame(rows, "subject_id bigint")


@dataclass
class ClinicalTables:
    """Lazily scanned clinical tables of one source folder."""

    spark: SparkSession
    source: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name, self.fmt)
        return self._cache[name]

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @property
    def chartevents(self) -> DataFrame:
        return self.table("chartevents")

    @property
    def labevents(self) -> DataFrame:
        return self.table("labevents")

    @property
    def noteevents(self) -> DataFrame:
        return self.table("noteevents")

    @property
    def prescriptions(self) -> DataFrame:
        return self.table("prescriptions")

    @property
    def cohort(self) -> DataFrame:
        return self.table("cohort")

    @property
    def lab_items(self) -> DataFrame:
        return self.table("lab_items")

    @property
    def vital_items(self) -> DataFrame:
        return self.table("vital_items")

    @property
    def word_vectors(self) -> DataFrame:
        return self.table("word_vectors")

    @property
    def note_classifier(self) -> DataFrame:
        return self.table("note_classifier")
