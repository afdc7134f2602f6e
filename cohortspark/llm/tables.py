"""Small Spark helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import checkpoint_root


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps don't repeat it.

    Spark removes these files with the frame where
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def lookup(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A settled narrow ``df`` marked for broadcast if it has at most ``most_rows`` rows, else as it is."""
    return F.broadcast(df) if df.count() <= most_rows else df


def crc_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``; null keys count as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % divisor


def in_share(key: Column, share: float) -> Column:
    """True for a repeatable pseudo-random ``share`` of the keys."""
    return F.pmod(F.xxhash64(key, F.lit("share")), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000)


def labelled_sample(texts: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """About ``most_rows`` random rows of ``texts`` (doc_id, text) with their ``label``; all, if there are fewer.

    ``labels`` (doc_id, label) is thinned by document id before the join, so
    that only the sampled texts are shuffled.  Of several labels for one
    document the largest counts.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    keep = in_share(F.col("doc_id"), most_rows / max(1, known.count()))
    return texts.select("doc_id", "text").where(keep).join(known.where(keep), "doc_id")
