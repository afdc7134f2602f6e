"""Repeatable random splits, folds, bootstrap draws and shuffles.

All randomness comes from a seeded hash of each row's key, so the result is
the same for the same seed and rows whatever the partitioning or input
order.  Ranks come from ``hash_rank``, which never gathers rows in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import BOOTSTRAP_FRACTION, BOOTSTRAP_REPLICATES, SEED, TEST_SHARE
from cohortspark.operators.ordering import hash_rank, seeded_hash


def train_test_split(df: DataFrame, key: str = "hadm_id", test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``split``: exactly ceil(test_share * n) rows are 'test', the rest 'train' (not stratified)."""
    n = df.count()
    n_test = math.ceil(test_share * n)
    ranked = hash_rank(df, [key], f"split:{seed}", rank_col="_rank", rows=n)
    return ranked.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_rank")


def stratified_folds(df: DataFrame, label: str, k: int, key: str = "hadm_id", seed: int = SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each class, fold sizes differ by at most one."""
    ranked = hash_rank(df, [key], f"folds:{seed}", partition_by=[label], rank_col="_rank")
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def seeded_shuffle(df: DataFrame, key: str = "hadm_id", seed: int = SEED) -> DataFrame:
    """Adds ``position`` 0..n-1, a repeatable random permutation of the rows."""
    return hash_rank(df, [key], f"shuffle:{seed}", rank_col="position")


def bootstrap_resample(
    df: DataFrame,
    key: str = "hadm_id",
    replicates: int = BOOTSTRAP_REPLICATES,
    fraction: float = BOOTSTRAP_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap draws (replicate, draw, key): each replicate draws floor(fraction * n) rows with replacement.

    Rows are numbered 0..n-1 by a seeded hash; each draw hashes
    (seed, replicate, draw) to a row number and joins on it, so no row list
    passes through the driver.
    """
    spark: SparkSession = df.sparkSession
    n = df.count()
    m = math.floor(fraction * n)
    numbered = hash_rank(df.select(key), [key], f"boot-rows:{seed}", rank_col="_row", rows=n)
    if m == 0 or n == 0:
        return spark.createDataFrame([], f"replicate int, draw int, {key} bigint")
    draws = spark.range(replicates * m).select(
        (F.col("id") / m).cast("int").alias("replicate"),
        F.pmod(F.col("id"), F.lit(m)).cast("int").alias("draw"),
    )
    draws = draws.withColumn("_row", F.pmod(seeded_hash(f"boot-draws:{seed}", "replicate", "draw"), F.lit(n)))
    return draws.join(numbered, "_row").select("replicate", "draw", key)
