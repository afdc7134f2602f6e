"""Fitted preprocessing: imputation and scaling of the tabular features, TF-IDF
and term selection of the notes, and the model input vectors they define.

Fitting reads training rows only; applying the fitted state to any row uses
no other row of its batch, so a patient gets the same vector alone or in a
batch, and replaying the state never refits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.config import MISSING_NOTE_TEXT, MODEL_FEATURES, TEXT_FEATURES
from cohortspark.operators import impute, scale, text

MODES = ["tabular", "text", "both"]


@dataclass
class TabularState:
    """Training donors for k-NN imputation, training means and min-max ranges."""

    donors: DataFrame
    means: dict
    ranges: dict
    cols: list = field(default_factory=lambda: list(MODEL_FEATURES))
    k: int = 5


@dataclass
class TextState:
    """IDF table of the training documents and the selected terms (alphabetical)."""

    idf: DataFrame
    terms: list
    text_col: str = "all_notes"


def fill_missing_text(df: DataFrame, cols=("all_notes",), fill: bool = True) -> DataFrame:
    """NULL note texts become 'Unknown' (``fill``), or rows lacking any of them drop."""
    if fill:
        return df.fillna({c: MISSING_NOTE_TEXT for c in cols})
    return df.dropna(subset=list(cols))


def fit_tabular(train: DataFrame, key: str = "hadm_id", cols=None, k: int = 5) -> TabularState:
    cols = list(cols or MODEL_FEATURES)
    donors = train.select(key, *[F.col(c).cast("double") for c in cols])
    means = impute.column_means(donors, cols)
    imputed_train = impute.knn_impute(donors, donors, cols, key, k)
    ranges = scale.fit_minmax(imputed_train, cols)
    return TabularState(donors, means, ranges, cols, k)


def fit_apply_tabular(train: DataFrame, df: DataFrame, key: str = "hadm_id") -> tuple[TabularState, DataFrame]:
    """``fit_tabular`` of ``train`` and ``apply_tabular`` of ``df``, which holds all rows of ``train``, with one search for neighbours."""
    cols = list(MODEL_FEATURES)
    donors, rows = (x.select(key, *[F.col(c).cast("double") for c in cols]) for x in (train, df))
    means = impute.column_means(donors, cols)
    imputed = impute.knn_impute(donors, rows, cols, key).checkpoint()
    ranges = scale.fit_minmax(imputed.join(donors.select(key), key, "left_semi"), cols)
    return TabularState(donors, means, ranges, cols), scale.apply_minmax(imputed, ranges, cols, keep=(key,))


def apply_tabular(state: TabularState, df: DataFrame, key: str = "hadm_id") -> DataFrame:
    """(key, *cols): imputed from the training donors, then scaled to the training ranges."""
    rows = df.select(key, *[F.col(c).cast("double") for c in state.cols])
    cands = impute.knn_candidates(rows, state.donors, state.cols, key, state.k, 20_000)
    imputed = impute.apply_imputation(rows, cands, state.cols, key, state.means)
    return scale.apply_minmax(imputed, state.ranges, state.cols, keep=(key,))


def fit_text(train: DataFrame, label: str, key: str = "hadm_id", text_col: str = "all_notes",
             k: int = TEXT_FEATURES) -> tuple[TextState, DataFrame]:
    """Fit IDF and chi-squared selection on training rows; returns the state and the chi2 table."""
    train = fill_missing_text(train, [text_col])
    weights, idf = text.tfidf(train, train, text_col, key)
    chi = text.chi2_scores(weights, train, label, key, k)
    terms = sorted(r.term for r in chi.where(F.col("selected") == 1).select("term").collect())
    return TextState(idf, terms, text_col), chi


def apply_text(state: TextState, df: DataFrame, key: str = "hadm_id") -> DataFrame:
    """(key, text_features) with the selected terms' TF-IDF weights."""
    rows = fill_missing_text(df, [state.text_col])
    weights = text.apply_tfidf(text.term_counts(rows, state.text_col, key), state.idf, key)
    return text.text_vectors(weights, state.terms, rows, key)


def tabular_vectors(state: TabularState, df: DataFrame, key: str = "hadm_id") -> DataFrame:
    """(key, tab_features): the imputed and scaled features as one array."""
    return apply_tabular(state, df, key).select(key, F.array(*state.cols).cast("array<double>").alias("tab_features"))


def design_vectors(mode: str, df: DataFrame, tabular: TabularState | None, text_state: TextState | None,
                   key: str = "hadm_id", scaled: DataFrame | None = None) -> DataFrame:
    """(key, features array<double>) for tabular, text or both (text first).

    ``scaled`` holds the ``tabular_vectors`` of ``df`` where they are known already.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode != "text":
        scaled = scaled or tabular_vectors(tabular, df, key)
    if mode == "tabular":
        return scaled.select(key, F.col("tab_features").alias("features"))
    texts = apply_text(text_state, df, key)
    if mode == "text":
        return texts.select(key, F.col("text_features").cast("array<double>").alias("features"))
    return texts.join(scaled, key).select(key, F.concat("text_features", "tab_features").cast("array<double>").alias("features"))
