"""Size-checked broadcasts.

A side is broadcast only after counting it against an explicit row bound.
Beyond the bound the join is left to the planner, which shuffles both sides
(and, with adaptive execution, may still broadcast at run time when the
measured size is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def row_count_at_most(df: DataFrame, max_rows: int) -> int | None:
    """Row count if it is at most ``max_rows``, else None (reads at most max_rows + 1 rows)."""
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) is not None else df


def within_ids(dictionary: DataFrame, column: str) -> Column:
    """A filter on ``column`` for the range of ids in ``dictionary``.

    It reaches the Parquet scan and skips most rows without a match, whatever
    the size of the dictionary; the join with the dictionary decides.
    """
    ends = dictionary.agg(F.min(column).alias("low"), F.max(column).alias("high")).first()
    return F.col(column).between(ends["low"], ends["high"])
