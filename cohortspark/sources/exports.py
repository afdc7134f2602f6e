"""Tables written for other tools, as Parquet or as headed CSV, and read back without loss.

CSV files follow the usual quoting rules: a quote inside a value is doubled,
and line breaks, quotes and commas stay inside quoted values. An empty text is
written as ``""``, a missing value as nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
#: A CSV file with line breaks in its values is read by one task, so files stay small.
FILE_ROWS = 50_000
#: What the reader takes an unquoted empty field for; it differs from the empty text, and no value consists of it.
MISSING = "\0missing\0"


def export_table(df: DataFrame, path: str, fmt: str = "csv", folders: Sequence[str] = ()) -> None:
    """Writes ``df`` to the new folder ``path``, with a folder inside for each value of the columns ``folders``."""
    writer = df.write.format(fmt).partitionBy(*folders)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS)
    writer.save(path)


def exported_table(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "csv") -> DataFrame:
    """A table that ``export_table`` wrote, with the given columns and types."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # Columns are checked against the header, and a row that doesn't fit the types is an error.
        reader = reader.options(**CSV_OPTIONS, multiLine=True, nullValue=MISSING, mode="FAILFAST")
    return reader.load(path)
