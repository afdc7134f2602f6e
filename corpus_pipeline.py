"""A training corpus from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written to the shared scratch folder and read back as the next stage's
input. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm import decontamination, sharding, shingle_join, source_mix, toxicity
from cohortspark.llm.tables import read
from cohortspark.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject."""
    return toxicity.without_toxic(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned until each source has its target share of words."""
    return source_mix.mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A shard and a slot in it for each document of the mix."""
    return sharding.balanced_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``source``."""
    docs = read(spark, source, "documents")
    for name, stage in STAGES:
        written = scratch_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, source).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
