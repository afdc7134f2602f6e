"""Global ranks and running sums without a single-task window.

A window with no PARTITION BY sends every row to one task.  These helpers
split the order into buckets instead:

* ``hash_rank`` orders rows by a seeded 60-bit hash of their key.  The top
  bits of the hash are the bucket, so buckets are equally full without any
  sampling; each bucket is ranked by its own window task and shifted by the
  row count of all earlier buckets.
* ``running_totals`` orders rows by a value.  Approximate quantiles of the
  value (a fixed-size sketch) give the bucket boundaries.

In both, the per-bucket totals table has at most ``buckets x groups`` rows,
where ``groups`` counts the distinct values of the partition columns
(labels, replicates): a proven bound, so it is broadcast.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    """A repeatable 60-bit hash of ``seed`` and the key columns.

    It is the first 15 hex digits of md5('<seed>:<key>:...') read as a
    number: independent of partitioning, row order and platform, and
    reproducible in plain SQL.
    """
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("bigint")


def bucket_bits_for(rows: int | None, rows_per_bucket: int = 1_000_000, max_bits: int = 20) -> int:
    if not rows or rows <= rows_per_bucket:
        return 4
    return min(max_bits, max(4, math.ceil(math.log2(rows / rows_per_bucket))))


def hash_rank(
    df: DataFrame,
    key: Sequence[str],
    seed: int | str,
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    rows: int | None = None,
) -> DataFrame:
    """Adds ``rank_col`` = 0-based position of each row, ordered by its seeded hash, within ``partition_by``."""
    key, partition_by = list(key), list(partition_by)
    bits = bucket_bits_for(rows)
    h = seeded_hash(seed, *key)
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - bits))
    counts = hashed.groupBy(*partition_by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition_by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition_by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*partition_by, "_b").orderBy("_h", *key)
    ranked = hashed.withColumn("_rn", F.row_number().over(inner)).join(F.broadcast(offsets), [*partition_by, "_b"])
    return ranked.withColumn(rank_col, (F.col("_off") + F.col("_rn") - 1).cast("bigint")).drop("_h", "_b", "_rn", "_off")


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = True,
    partition_by: Sequence[str] = (),
    buckets: int = 64,
    prefix: str = "cum_",
) -> DataFrame:
    """Adds ``cum_<c>``: the sum of ``c`` over rows up to and including this one in ``order_col`` order.

    ``order_col`` must be unique within each partition (aggregate ties first).
    """
    sum_cols, partition_by = list(sum_cols), list(partition_by)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, probs, 10000).alias("b")).first()["b"] or []
    bounds = sorted(set(float(b) for b in bounds))
    x = F.col(order_col)
    above = sum((F.when(x > F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    bucket = (F.lit(len(bounds)) - above) if descending else above
    keyed = df.withColumn("_b", bucket.cast("int"))
    totals = keyed.groupBy(*partition_by, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*partition_by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *partition_by, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_cols]
    )
    order = x.desc() if descending else x.asc()
    upto = Window.partitionBy(*partition_by, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = keyed.select("*", *[F.sum(c).over(upto).alias(f"_w_{c}") for c in sum_cols])
    joined = within.join(F.broadcast(offsets), [*partition_by, "_b"])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_w_{c}")).alias(f"{prefix}{c}") for c in sum_cols]
    )
