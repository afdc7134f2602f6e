import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from cohortspark.operators import attributions, shapley


@pytest.fixture(scope="module")
def small_gbt(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(300, 4)), 2)
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] - 0.3 * x[:, 3] + rng.normal(0, 0.5, 300)) > 0).astype(float)
    rows = spark.createDataFrame([(int(i), float(y[i]), [float(v) for v in x[i]]) for i in range(300)],
                                 "hadm_id long, label double, features array<double>")
    model = GBTClassifier(featuresCol="vector", maxIter=6, maxDepth=3, stepSize=0.3, seed=1).fit(
        rows.withColumn("vector", array_to_vector("features")))
    return model, x


def model_log_odds(spark, model, values):
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(values)],
                               "i long, features array<double>")
    out = model.transform(df.withColumn("vector", array_to_vector("features")))
    got = {r.i: 2.0 * r.raw[1] for r in out.select("i", vector_to_array("rawPrediction").alias("raw")).collect()}
    return np.array([got[i] for i in range(len(values))])


def test_paths_reproduce_model_log_odds(spark, small_gbt):
    model, x = small_gbt
    paths = shapley.boosted_tree_paths(model)
    assert shapley.log_odds(x[:40], paths) == pytest.approx(model_log_odds(spark, model, x[:40]), abs=1e-9)


def test_values_match_subset_enumeration_on_hybrid_inputs(spark, small_gbt):
    model, x = small_gbt
    explained, background = x[:4], x[100:106]
    d = x.shape[1]
    hybrids, index = [], {}
    for i, xi in enumerate(explained):
        for j, zj in enumerate(background):
            for mask in itertools.product((0, 1), repeat=d):
                index[(i, j, mask)] = len(hybrids)
                hybrids.append(np.where(np.array(mask) == 1, xi, zj))
    f = model_log_odds(spark, model, np.array(hybrids))
    expected = np.zeros((len(explained), d))
    for i in range(len(explained)):
        for j in range(len(background)):
            for k in range(d):
                for mask in itertools.product((0, 1), repeat=d):
                    if mask[k]:
                        continue
                    s = sum(mask)
                    with_k = tuple(1 if t == k else mask[t] for t in range(d))
                    w = math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d)
                    expected[i, k] += w * (f[index[(i, j, with_k)]] - f[index[(i, j, mask)]])
    expected /= len(background)
    got = shapley.shapley_matrix(explained, background, shapley.boosted_tree_paths(model))
    assert got == pytest.approx(expected, abs=1e-9)


def test_job_values_add_up_to_log_odds_minus_base(spark, small_gbt):
    model, x = small_gbt
    rows = spark.createDataFrame([(int(i), [float(v) for v in x[i]]) for i in range(200, 260)],
                                 "hadm_id long, features array<double>")
    background = x[:20]
    out = shapley.tree_attributions(rows, model, background, ["a", "b", "c", "d"])
    sums = {r.hadm_id: (r.total, r.base) for r in out.groupBy("hadm_id").agg(
        F.sum("attribution").alias("total"), F.first("base_value").alias("base")).collect()}
    assert set(sums) == set(range(200, 260))
    lo = model_log_odds(spark, model, x[200:260])
    base = model_log_odds(spark, model, background).mean()
    for i, hadm in enumerate(range(200, 260)):
        assert sums[hadm][0] == pytest.approx(lo[i] - base, abs=1e-9)
        assert sums[hadm][1] == pytest.approx(base, abs=1e-9)


def test_forest_attributions_add_up_over_blocks(spark, small_gbt):
    from pyspark.ml.classification import RandomForestClassifier

    _, x = small_gbt
    rows = spark.createDataFrame([(i, float(r[0] * r[1] > 0), [float(v) for v in r]) for i, r in enumerate(x[:60])],
                                 "hadm_id long, label double, features array<double>").withColumn("vector", array_to_vector("features"))
    model = RandomForestClassifier(featuresCol="vector", numTrees=7, maxDepth=4, seed=1).fit(rows)
    proba = {r.hadm_id: r.p[1] for r in model.transform(rows).select("hadm_id", vector_to_array("probability").alias("p")).collect()}
    base = sum(proba.values()) / len(proba)
    one = shapley.forest_attributions(rows, model, ["a", "b", "c", "d"]).toPandas()
    many = shapley.forest_attributions(rows, model, ["a", "b", "c", "d"], block_rows=13).toPandas()
    for found in (one, many):
        assert len(found) == 240
        sums = found.groupby("hadm_id").attribution.sum()
        assert all(sums[i] == pytest.approx(p - base, abs=1e-9) for i, p in proba.items())
        assert found.groupby("feature").attribution.sum().tolist() == pytest.approx([0.0] * 4, abs=1e-9)


def test_pattern_counts_give_the_same_values_as_all_pairs(spark, small_gbt):
    model, x = small_gbt
    rows = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "hadm_id long, features array<double>")
    found = {r.hadm_id: r.attributions for r in shapley.boosted_attributions(rows.repartition(5), model).collect()}
    expected = shapley.shapley_matrix(x, x, shapley.boosted_tree_paths(model))
    assert np.array([found[i] for i in range(len(x))]) == pytest.approx(expected, abs=1e-9)
    assert shapley.boosted_attributions(rows.where("hadm_id < 0"), model).count() == 0


def test_forest_patterns_give_the_same_values_as_all_pairs(spark):
    from pyspark.ml.classification import RandomForestClassifier

    x = np.round(np.random.default_rng(5).normal(size=(150, 6)), 1)
    rows = spark.createDataFrame([(i, float(r[0] * r[1] + r[2] > 0), [float(v) for v in r]) for i, r in enumerate(x)],
                                 "hadm_id long, label double, features array<double>").withColumn("vector", array_to_vector("features"))
    model = RandomForestClassifier(featuresCol="vector", numTrees=5, maxDepth=20, seed=1).fit(rows)
    paths = shapley._compiled(shapley.forest_paths(spark, model))
    assert shapley.pattern_matrix(x[:90], x[40:], paths) == pytest.approx(shapley.shapley_matrix(x[:90], x[40:], paths), abs=1e-12)
    reached = shapley.log_odds(x, shapley.forest_paths(spark, model))
    proba = [r.p[1] for r in model.transform(rows).orderBy("hadm_id").select(vector_to_array("probability").alias("p")).collect()]
    assert reached == pytest.approx(proba, abs=1e-9)


def test_linear_contributions_sum_to_margin_minus_mean_margin(spark):
    x, w = np.arange(12.0).reshape(4, 3) ** 2, np.array([0.5, -2.0, 0.0])
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "hadm_id long, features array<double>")
    found = attributions.linear_contributions(rows, w)
    sums = {r.hadm_id: sum(r.attributions) for r in found.collect()}
    assert [sums[i] for i in range(4)] == pytest.approx(x @ w - (x @ w).mean())
    by_feature = {r.pos: r.importance for r in attributions.importance(found).collect()}
    assert [by_feature[i] for i in range(3)] == pytest.approx(np.abs((x - x.mean(0)) * w).mean(0))
