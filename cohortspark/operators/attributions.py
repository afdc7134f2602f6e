"""Feature attributions: linear-model contributions and their ranking."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_attributions(df: DataFrame, weights: dict[str, float], background: DataFrame,
                        key: str = "hadm_id") -> DataFrame:
    """(key, feature, attribution) with attribution = w_j (x_j - background mean of x_j).

    Per row the attributions add up to the row's margin minus the mean
    margin of the background.  The background means form one row of
    len(weights) numbers.
    """
    cols = list(weights)
    means = background.agg(*[F.avg(c).alias(c) for c in cols]).first()
    stack = ", ".join(
        f"'{c}', CAST({float(weights[c])!r} AS DOUBLE) * (`{c}` - CAST({float(means[c] or 0.0)!r} AS DOUBLE))"
        for c in cols)
    return df.select(key, F.expr(f"stack({len(cols)}, {stack}) AS (feature, attribution)"))


def rank_attributions(attr: DataFrame, feature_order: Sequence[str], k: int = 20) -> DataFrame:
    """Top k features by mean |attribution|; ties to the earlier feature in ``feature_order``."""
    spark = attr.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(feature_order)], "feature string, pos int")
    imp = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("importance"))
    top = imp.join(F.broadcast(order), "feature").orderBy(F.desc("importance"), F.asc("pos")).limit(k)
    rows = top.collect()
    out = [(i + 1, r.feature, float(r.importance)) for i, r in enumerate(
        sorted(rows, key=lambda r: (-r.importance, r.pos)))]
    return spark.createDataFrame(out, "rank int, feature string, importance double")


def linear_contributions(rows: DataFrame, weights: Sequence[float], key: str = "hadm_id") -> DataFrame:
    """(key, attributions array<double>): weight x (value - mean over ``rows``) of each entry of ``features``."""
    found = rows.select(F.posexplode("features").alias("pos", "x")).groupBy("pos").agg(F.avg("x").alias("mean")).collect()
    means = {r["pos"]: r["mean"] for r in found}
    offsets = F.array(*[F.lit(float(w) * means.get(i, 0.0)) for i, w in enumerate(weights)])
    factors = F.array(*[F.lit(float(w)) for w in weights])
    return rows.select(key, F.transform("features", lambda x, i: x * F.get(factors, i) - F.get(offsets, i)).alias("attributions"))


def importance(attributed: DataFrame) -> DataFrame:
    """(pos, importance): mean absolute attribution of each entry of ``attributions``."""
    return attributed.select(F.posexplode("attributions").alias("pos", "x")).groupBy("pos").agg(F.avg(F.abs("x")).alias("importance"))
