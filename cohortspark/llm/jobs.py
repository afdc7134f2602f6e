"""Named jobs over a folder of corpus tables: each takes (spark, source) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.llm import decontamination, language_id, page_text, personal_data, quality, sharding, shingle_join, source_mix
from cohortspark.llm import token_alignment, toxicity, vector_search, web_archive
from cohortspark.llm.tables import read
from cohortspark.session import scratch_dir


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 largest inner products of every query vector with all other vectors."""
    return vector_search.top_products(read(spark, source, "embeddings"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(read(spark, source, "documents"), read(spark, source, "labels"))


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_texts(read(spark, source, "pages"))


def page_archive(spark: SparkSession, source: str) -> DataFrame:
    """Writes all web pages to new WARC archives in the shared scratch folder and lists what they hold."""
    archives = scratch_dir(spark, "archives")
    web_archive.write_archives(read(spark, source, "pages"), archives)
    return web_archive.archived_pages(spark, archives)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """How many words a mix of all sources by target weights takes from every document."""
    return source_mix.mixture_report(read(spark, source, "documents"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """A shard and slot for every document; copies share a shard and shards have equal row counts."""
    return sharding.balanced_shards(read(spark, source, "documents"))


def document_language(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document."""
    return language_id.languages(read(spark, source, "documents"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(read(spark, source, "documents"), read(spark, source, "labels"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return shingle_join.near_duplicates(read(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """The benchmark items that every document repeats, and how many of its words they cover."""
    return decontamination.contamination(read(spark, source, "documents"), read(spark, source, "benchmark"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """The e-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.personal_data_report(read(spark, source, "documents"))


def tokenizer_alignment(spark: SparkSession, source: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document and over the corpus."""
    return token_alignment.alignment_report(read(spark, source, "documents"))
