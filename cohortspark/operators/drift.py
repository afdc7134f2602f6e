"""Comparison of the feature distributions of two groups of patients."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.ordering import running_totals

GROUPS = ("seen", "unseen")


def feature_drift(rows: DataFrame, features: Sequence[str], seen: Column) -> DataFrame:
    """For each feature, counts, shares of NULLs and means of the rows that are ``seen`` and of the others, and their distance.

    The distance is the largest difference between the two cumulative
    distributions of the non-NULL values (the Kolmogorov-Smirnov statistic),
    taken after rounding to 6 decimals.  It comes from counts per distinct
    value and running totals over them, so that no task sorts a whole feature.
    Shares and means of an empty group, and the distance from it, are NULL.
    """
    pairs = ", ".join(f"'{f}', cast(`{f}` as double)" for f in features)
    long = rows.select(F.when(seen, 0).otherwise(1).alias("who"), F.expr(f"stack({len(features)}, {pairs}) AS (feature, value)"))

    def of(group: int, value: Column | str) -> Column:
        return F.when(F.col("who") == group, value)

    stats = long.groupBy("feature").agg(*[x for k, g in enumerate(GROUPS) for x in (
        F.count(of(k, F.lit(1))).alias(f"{g}_all"), F.count(of(k, F.col("value"))).alias(f"{g}_n"), F.avg(of(k, F.col("value"))).alias(f"{g}_mean"))])
    # Adding zero turns -0.0 into 0.0.
    values = long.where("value is not null").groupBy("feature", (F.round("value", 6) + F.lit(0.0)).alias("value")).agg(
        *[F.count(of(k, F.lit(1))).alias(g) for k, g in enumerate(GROUPS)])
    sums = running_totals(values, "value", GROUPS, descending=False, partition_by=["feature"]).join(F.broadcast(stats), "feature")
    share = [F.try_divide(F.col(f"cum_{g}").cast("double"), F.col(f"{g}_n").cast("double")) for g in GROUPS]
    distance = sums.groupBy("feature").agg(F.max(F.abs(share[0] - share[1])).alias("distance"))

    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    found = F.broadcast(names).join(stats, "feature", "left").join(distance, "feature", "left")
    nulls = [F.try_divide((F.col(f"{g}_all") - F.col(f"{g}_n")).cast("double"), F.col(f"{g}_all").cast("double")).alias(f"{g}_null_share") for g in GROUPS]
    return found.select("feature", *[F.coalesce(f"{g}_n", F.lit(0)).alias(f"{g}_n") for g in GROUPS], *nulls, *[f"{g}_mean" for g in GROUPS], "distance")
