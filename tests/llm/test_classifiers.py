"""Held-out accuracy of the trained classifiers on invented texts, and defined results for odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from cohortspark.llm import language_id, quality, sharding, shingle_join, source_mix, toxicity

from .rows import LETTERS, documents, prose


def accuracy(found, truth, column="predicted"):
    rows = [r for r in found.collect() if r.held_out and r.doc_id in truth]
    return sum(r[column] == truth[r.doc_id] for r in rows) / len(rows)


def test_toxicity_finds_folded_insults_and_spares_exceptions(spark):
    rng = random.Random(5)
    rows, truth = [], {}
    for k in range(600):
        truth[k] = int(k % 4 == 0)
        # "grumbel" and "vexnar" are made-up insults.
        added = rng.choice([" grumbel {} grumbel", " vexnars {} vexnar"]) if truth[k] else " trash can {}"
        rows.append((k, prose(rng, 60) + added.format(prose(rng, 5)), "s"))
    docs, labels = documents(spark, rows), spark.createDataFrame([(k, v) for k, v in truth.items()] + [(1, None), (None, 1)], "doc_id long, toxic int")
    assert accuracy(toxicity.toxicity_scores(docs, labels), truth) > 0.97
    model = toxicity.learn_toxicity(docs, labels)
    clean, *toxic = model.scores(["kara trash can lovi", "kara Grumb3l GRUMBEL lovi", "gruмbеl gruмbеl"])
    assert clean < 0.3 and min(toxic) > 0.7
    odd = documents(spark, [(1, None, "s"), (2, "", "s"), (2, "", "s"), (None, "grumbel " * 50_000, "s")])
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs.union(odd), labels).where("doc_id is null or doc_id < 3").collect()}
    assert found[None].predicted == 1 and found[2].predicted == 0
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    truth = {k: int(k % 5 != 0) for k in range(800)}
    rows = [(k, prose(rng, 80) if good else " ".join(w + "%%" for w in prose(rng, 80).split()), "s") for k, good in truth.items()]
    labels = spark.createDataFrame(list(truth.items()), "doc_id long, quality int")
    docs = documents(spark, rows + [(900, None, "s"), (901, "", "s"), (902, "x" * 100_000, "s")])
    found = quality.quality_scores(docs, labels)
    assert accuracy(found, truth) > 0.97
    assert found.count() == 803 and found.where("score between 0 and 1").count() == 803


def test_language_on_held_out_texts(spark):
    rng = random.Random(7)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)] for lang, letters in LETTERS.items()}
    truth = {k: rng.choice(list(words)) for k in range(400)}
    rows = [(k, prose(rng, rng.choice([8, 50, 700]), words[lang]), lang, 1) for k, lang in truth.items()]
    rows += [(900, None, "xx", 1), (901, "12 !", "xx", 1), (902, "abc", None, 1), (903, "", None, 1)]
    found = language_id.languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int"))
    assert accuracy(found, truth, "lang_pred") > 0.97
    odd = {r.doc_id: (r.lang_pred, r.score) for r in found.where("doc_id >= 900").collect()}
    assert odd[900] == odd[901] == odd[903] == ("und", 0.0) and odd[902][0] == "xx"
    unknown = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language_id.languages(unknown).first().lang_pred == "und"


@pytest.mark.parametrize(
    "run",
    [
        lambda d, l: toxicity.toxicity_scores(d, l),
        lambda d, l: quality.quality_scores(d, l.withColumnRenamed("toxic", "quality")),
        lambda d, l: language_id.languages(d.withColumn("lang", F.lit("xx"))),
        lambda d, l: shingle_join.near_duplicates(d),
        lambda d, l: shingle_join.one_of_each(d),
        lambda d, l: source_mix.mixture_report(d),
        lambda d, l: sharding.balanced_shards(d),
    ],
)
def test_empty_tables_give_no_rows(spark, run):
    assert run(documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
