"""Note-encoding jobs: word ids, mean embeddings, length profiles, batches, dropout and an embedding classifier."""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.config import MODEL_FEATURES, NOTE_COLUMNS
from cohortspark.operators import cohort, models, note_classifier, preparation, sampling, subwords, tokens
from cohortspark.operators import evaluation as ev
from cohortspark.plans import events
from cohortspark.plans.events import materialized_feature_table
from cohortspark.plans.transform import scaled_features
from cohortspark.session import scratch_dir
from cohortspark.sources.tables import ClinicalTables


def encode_note_words(spark: SparkSession, source: str, column: str = "all_notes",
                      length: int = tokens.DEFAULT_LENGTH, padding: str = "right") -> DataFrame:
    """Word ids of each admission's note text from the word-vector vocabulary, cut or padded to ``length``."""
    texts = events.note_texts(spark, source)
    return tokens.encode_words(texts, ClinicalTables(spark, source).word_vectors, column, length, padding)


def mean_note_embedding(spark: SparkSession, source: str, column: str = "all_notes") -> DataFrame:
    """Mean word vector of every word of each admission's note text."""
    texts = events.note_texts(spark, source)
    return tokens.mean_embedding(texts, ClinicalTables(spark, source).word_vectors, column)


def token_length_profile(spark: SparkSession, source: str) -> DataFrame:
    """Histogram of note lengths in words, per note column."""
    return tokens.length_profile(events.note_texts(spark, source))


def pad_note_batches(spark: SparkSession, source: str, batch_size: int = tokens.DEFAULT_BATCH) -> DataFrame:
    """Unpadded word ids padded to the longest sequence of each batch of ``batch_size``, with masks."""
    texts = events.note_texts(spark, source)
    encoded = tokens.encode_words(texts, ClinicalTables(spark, source).word_vectors, length=None)
    return tokens.pad_batches(encoded, batch_size)


def word_dropout(spark: SparkSession, source: str, rate: float = 0.1, seed: int = 0) -> DataFrame:
    """Encoded word ids with each position masked to 0 with probability ``rate``."""
    return tokens.word_dropout(encode_note_words(spark, source), rate, seed)


def prepare_token_datasets(spark: SparkSession, source: str, column: str = "all_notes",
                           label: str = "mort_target") -> DataFrame:
    """Split feature rows with notes as (token ids of one note column, label, scaled tabular features).

    Rows lacking either note column are left out; imputation and scaling are
    fitted on the training rows of the seeded split.
    """
    ft = materialized_feature_table(spark, source)
    rows = preparation.fill_missing_text(ft, ("first_notes", "all_notes"), fill=False)
    split = sampling.train_test_split(rows.select("hadm_id"), "hadm_id").select("hadm_id", "split")
    rows = rows.join(split, "hadm_id")
    state = preparation.fit_tabular(rows.where(F.col("split") == "train"))
    scaled = preparation.apply_tabular(state, rows).select(
        "hadm_id", F.array(*[F.col(c) for c in MODEL_FEATURES]).cast("array<double>").alias("features"))
    ids = tokens.encode_words(rows, ClinicalTables(spark, source).word_vectors, column)
    out = rows.select("hadm_id", "split", F.col(label).cast("int").alias("label")) \
        .join(ids.select("hadm_id", "token_ids"), "hadm_id").join(scaled, "hadm_id")
    order = sampling.seeded_shuffle(out.select("hadm_id"))
    return out.join(order, "hadm_id").orderBy("position").select(
        "hadm_id", "split", "token_ids", "label", "features")


def fit_embedding_classifier(spark: SparkSession, source: str, label: str = "mort_target") -> DataFrame:
    """A small neural classifier on mean all_notes embeddings plus scaled tabular features.

    Training rows are those of the fixed split (hadm_id % 5 != 0); rows
    without notes drop.  Imputation and scaling are fitted on training rows,
    so test rows never touch the fit.  Every kept row is scored.
    """
    scaled, ft = scaled_features(spark, source)
    embedded = tokens.mean_embedding(ft, ClinicalTables(spark, source).word_vectors, "all_notes")
    rows = ft.select("hadm_id", "split", F.col(label).cast("int").alias(label)).join(embedded, "hadm_id") \
        .join(scaled.select("hadm_id", *MODEL_FEATURES), "hadm_id").select(
            "hadm_id", "split", label,
            F.concat("embedding", F.array(*[F.col(c) for c in MODEL_FEATURES])).cast("array<double>")
            .alias("features")).checkpoint(eager=True)
    model = models.fit_perceptron(rows.where(F.col("split") == "train"), label)
    scored = model.transform(rows.withColumn("vector", array_to_vector("features")))
    proba = models.class_one()
    return scored.select("hadm_id", "split", proba.alias("proba"),
                         F.when(proba >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def encode_note_subwords(spark: SparkSession, source: str, column: str = "all_notes",
                         max_length: int = subwords.MAX_LENGTH, tokenizer: str | None = None) -> DataFrame:
    """Note texts as subword ids cut to ``max_length`` and padded, with attention masks.

    ``tokenizer`` is the JSON file of a tokenizer that drops white space, by
    default word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return subwords.encode_subwords(events.note_texts(spark, source), tokenizer, column, max_length)


def classify_note_texts(spark: SparkSession, source: str) -> DataFrame:
    """Both scores and the predicted class of every note text, by the trained model in the note_classifier table."""
    t, texts = ClinicalTables(spark, source), events.note_texts(spark, source).checkpoint()
    model = note_classifier.load_classifier(t.note_classifier)
    found = [note_classifier.class_scores(texts, column, t.word_vectors, model).withColumn("text_column", F.lit(column)) for column in NOTE_COLUMNS]
    return found[0].unionByName(found[1]).select(
        "hadm_id", "text_column", F.get("scores", F.lit(0)).alias("score_0"), F.get("scores", F.lit(1)).alias("score_1"), "predicted")


def evaluate_note_classifier(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """How well the trained text model's classes match prolonged stays, for each of the two note texts.

    The scores of all texts are kept in ``output`` (default: a fresh scratch folder).
    """
    output = output or scratch_dir(spark, "classified-notes")
    classify_note_texts(spark, source).write.parquet(output)
    t = ClinicalTables(spark, source)
    truth = cohort.outcome_labels(t.admissions, t.patients).select("hadm_id", F.col("prolonged_stay_target").cast("int").alias("label"))
    metrics = ev.classification_metrics(spark.read.parquet(output).join(truth, "hadm_id"), ["text_column"])
    columns = spark.createDataFrame([(c,) for c in NOTE_COLUMNS], "text_column string")
    return columns.join(metrics, "text_column", "left").fillna(0)
