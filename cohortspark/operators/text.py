"""Note text features: tokens, TF-IDF, chi-squared term selection and the design matrix.

Tokens are maximal runs of two or more Unicode letters, digits or
underscores in the lower-cased text, so accented words stay whole.  All of
it is built-in Spark expressions: ``regexp_extract_all`` and ``explode``
produce (document, term) rows, and everything after is grouping and joins.
The IDF table is joined by term; it is broadcast only after a size check,
and otherwise the shuffle join relies on adaptive skew handling for very
common terms.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.config import MISSING_NOTE_TEXT, TEXT_FEATURES
from cohortspark.operators.bounded import broadcast_if_bounded

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
WORD_PATTERN = r"[\p{L}\p{N}_]+"
IDF_BROADCAST_MAX_ROWS = 500_000


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def term_counts(df: DataFrame, text_col: str, key: str = "hadm_id") -> DataFrame:
    """(key, term, count) for every term of every document; NULL text reads as 'Unknown'."""
    text = F.coalesce(F.col(text_col), F.lit(MISSING_NOTE_TEXT))
    return (
        df.select(key, F.explode(tokens(text)).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fit_idf(train_counts: DataFrame, n_docs: int, key: str = "hadm_id") -> DataFrame:
    """(term, idf) with idf = ln((1 + n) / (1 + df)) + 1 over training documents."""
    df_counts = train_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df_counts.select(
        "term", (F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def apply_tfidf(counts: DataFrame, idf: DataFrame, key: str = "hadm_id") -> DataFrame:
    """(key, term, weight): count x idf over vocabulary terms, L2-normalised per document."""
    idf = broadcast_if_bounded(idf, IDF_BROADCAST_MAX_ROWS)
    raw = counts.join(idf, "term").select(key, "term", (F.col("count") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("w") / norm).alias("weight")).where(F.col("weight") > 0)


def tfidf(train: DataFrame, df: DataFrame, text_col: str = "all_notes", key: str = "hadm_id") -> tuple[DataFrame, DataFrame]:
    """Fit IDF on ``train`` documents and weight every document of ``df``: (weights, idf)."""
    train_counts = term_counts(train, text_col, key)
    n_docs = train.count()
    idf = fit_idf(train_counts, n_docs, key)
    return apply_tfidf(term_counts(df, text_col, key), idf, key), idf


def chi2_scores(train_weights: DataFrame, train_labels: DataFrame, label: str, key: str = "hadm_id",
                k: int = TEXT_FEATURES) -> DataFrame:
    """(term, chi2, selected) for every training term; the k best are selected.

    O_c is the sum of a term's weights over training rows of class c and
    E_c = (rows of class c / training rows) x (O_0 + O_1); a class with
    E_c = 0 adds nothing.  Among equal scores the alphabetically later term
    wins; scores count as equal up to nine decimals, since sums depend on the
    order of addition.  The top k come from a per-partition top-k merged once.
    """
    labels = train_labels.select(key, F.col(label).cast("int").alias("_y"))
    shares = labels.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_y") == 1).alias("n1")).first()
    n, n1 = shares["n"], shares["n1"]
    p1 = n1 / n if n else 0.0
    p0 = 1.0 - p1 if n else 0.0
    obs = train_weights.join(labels, key).groupBy("term").agg(
        F.sum(F.when(F.col("_y") == 0, F.col("weight")).otherwise(0.0)).alias("o0"),
        F.sum(F.when(F.col("_y") == 1, F.col("weight")).otherwise(0.0)).alias("o1"),
    )
    total = F.col("o0") + F.col("o1")
    e0, e1 = F.lit(p0) * total, F.lit(p1) * total

    def part(o: Column, e: Column) -> Column:
        return F.when(e > 0, (o - e) * (o - e) / e).otherwise(F.lit(0.0))

    scored = obs.select("term", (part(F.col("o0"), e0) + part(F.col("o1"), e1)).alias("chi2"))
    top = scored.orderBy(F.desc(F.round("chi2", 9)), F.desc("term")).limit(k).select("term", F.lit(1).alias("selected"))
    return scored.join(top, "term", "left").select(
        "term", "chi2", F.coalesce("selected", F.lit(0)).cast("int").alias("selected"))


def text_vectors(weights: DataFrame, selected_terms: Sequence[str], rows: DataFrame, key: str = "hadm_id") -> DataFrame:
    """(key, text_features): weights of the selected terms in alphabetical order, 0 where absent."""
    terms = sorted(selected_terms)
    spark = weights.sparkSession
    index = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, idx int")
    picked = weights.join(F.broadcast(index), "term").groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "weight"))).alias("_m"))
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(len(terms) - 1)) if terms else F.array().cast("array<int>"),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)),
    ) if terms else F.array().cast("array<double>")
    return rows.select(key).join(picked, key, "left").select(key, dense.alias("text_features"))
