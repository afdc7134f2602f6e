"""Min-max scaling fitted on training rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column over training rows: one aggregate row of 2 x len(cols) numbers."""
    row = train.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def apply_minmax(df: DataFrame, ranges: dict, cols: Sequence[str], keep: Sequence[str] = ("hadm_id",)) -> DataFrame:
    """(x - lo) / (hi - lo), or x - lo for a constant column; nothing is clipped."""
    out = []
    for c in cols:
        lo, hi = ranges[c]
        lo = 0.0 if lo is None else float(lo)
        hi = lo if hi is None else float(hi)
        x = F.col(c).cast("double")
        out.append(((x - F.lit(lo)) / F.lit(hi - lo) if hi != lo else x - F.lit(lo)).alias(c))
    return df.select(*keep, *out)


def minmax_scale(train: DataFrame, df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("hadm_id",)) -> DataFrame:
    return apply_minmax(df, fit_minmax(train, cols), cols, keep)
