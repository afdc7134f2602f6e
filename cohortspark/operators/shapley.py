"""Interventional Shapley values of tree ensembles against background rows.

For one explained row x and one background row z, the model output on a
hybrid input (x's values on a feature set S, z's elsewhere) reaches a leaf
exactly when every feature tested on that leaf's path is taken from the row
that follows the path.  Per leaf, the features split into those only x can
satisfy (U, must be in S), those only z can satisfy (V, must stay out of S)
and neutral ones.  The leaf's Shapley share is then closed-form:

    phi_i += v * (|U|-1)! |V|! / (|U|+|V|)!   for i in U
    phi_i -= v * |U|! (|V|-1)! / (|U|+|V|)!   for i in V

Values are averaged over the background rows.  The explained output is the
log-odds of the boosted model, 2 * sum_t w_t tree_t(x); per row the values
add up to its log-odds minus the background mean log-odds.

The paths (at most trees x leaves) and the background sample are small and
bounded by parameters, so both ship to every task; explained rows stay
partitioned and are processed in Arrow batches by ``mapInPandas``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import scratch_dir


@dataclass
class TreePath:
    """One root-to-leaf path: its output and the (feature, threshold, goes_left) tests."""

    value: float
    tests: list[tuple[int, float, bool]]


def _walk(node, tests, weight, out):
    if node.getClass().getSimpleName() == "LeafNode":
        out.append(TreePath(weight * float(node.prediction()), list(tests)))
        return
    split = node.split()
    if split.getClass().getSimpleName() != "ContinuousSplit":
        raise ValueError("only continuous splits are supported")
    f, t = int(split.featureIndex()), float(split.threshold())
    _walk(node.leftChild(), tests + [(f, t, True)], weight, out)
    _walk(node.rightChild(), tests + [(f, t, False)], weight, out)


def boosted_tree_paths(model) -> list[TreePath]:
    """Every leaf path of a fitted GBT classifier, valued in log-odds (2 x tree weight x leaf)."""
    paths: list[TreePath] = []
    for tree, w in zip(model.trees, model.treeWeights):
        _walk(tree._java_obj.rootNode(), [], 2.0 * float(w), paths)
    return paths


def forest_paths(spark: SparkSession, model) -> list[TreePath]:
    """Every leaf path of a fitted random forest, valued in its share of the class-1 probability.

    The nodes come from the saved model: to ask the model for them one by one takes minutes for deep trees.
    """
    saved = scratch_dir(spark, "forest")
    model.save(saved)
    nodes = spark.read.parquet(f"{saved}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), "nodeData.split.numCategories",
        (F.coalesce(F.get("nodeData.impurityStats", F.lit(1)), F.lit(0.0))
         / F.greatest(F.aggregate("nodeData.impurityStats", F.lit(0.0), lambda a, x: a + x), F.lit(1e-300))).alias("share"))
    trees: dict[int, dict] = {}
    for tree, node, *rest in nodes.toPandas().itertuples(index=False):
        trees.setdefault(tree, {})[node] = rest
    paths: list[TreePath] = []

    def walk(tree: dict, node: int, tests: list) -> None:
        left, right, feature, threshold, categories, share = tree[node]
        if left < 0:
            paths.append(TreePath(share / len(trees), tests))
            return
        if categories != -1:
            raise ValueError("only continuous splits are supported")
        walk(tree, left, tests + [(feature, threshold, True)])
        walk(tree, right, tests + [(feature, threshold, False)])

    for _, tree in sorted(trees.items()):
        walk(tree, 0, [])
    return paths


def _compiled(paths: Sequence[TreePath]):
    """Per path: value, node arrays and the node-to-distinct-feature map."""
    out = []
    for p in paths:
        feats = np.array([f for f, _, _ in p.tests], dtype=np.int64)
        thr = np.array([t for _, t, _ in p.tests], dtype=np.float64)
        left = np.array([g for _, _, g in p.tests], dtype=bool)
        distinct, slot = np.unique(feats, return_inverse=True)
        out.append((p.value, feats, thr, left, distinct, slot))
    return out


def _follows(values: np.ndarray, feats, thr, left, slot, n_distinct) -> np.ndarray:
    """(rows, distinct features): the row satisfies every test of that feature on the path."""
    ok = (values[:, feats] <= thr) == left
    per = np.ones((values.shape[0], n_distinct), dtype=bool)
    for j in range(len(feats)):
        per[:, slot[j]] &= ok[:, j]
    return per


def shapley_matrix(x: np.ndarray, z: np.ndarray, paths: Sequence[TreePath]) -> np.ndarray:
    """(rows of x, features): interventional Shapley values averaged over background rows z."""
    compiled = _compiled(paths) if paths and isinstance(paths[0], TreePath) else paths
    depth = max((len(c[4]) for c in compiled), default=0)
    fact = np.array([math.factorial(i) for i in range(depth + 2)], dtype=np.float64)
    phi = np.zeros(x.shape, dtype=np.float64)
    m = z.shape[0]
    for value, feats, thr, left, distinct, slot in compiled:
        if len(feats) == 0:
            continue
        g = len(distinct)
        xo = _follows(x, feats, thr, left, slot, g)[:, None, :]
        zo = _follows(z, feats, thr, left, slot, g)[None, :, :]
        u = xo & ~zo
        v = ~xo & zo
        reach = np.all(xo | zo, axis=2)
        a = u.sum(axis=2)
        b = v.sum(axis=2)
        total = fact[a + b]
        w_u = np.where(reach & (a > 0), fact[np.maximum(a - 1, 0)] * fact[b] / total, 0.0)
        w_v = np.where(reach & (b > 0), fact[a] * fact[np.maximum(b - 1, 0)] / total, 0.0)
        share = (u * w_u[:, :, None] - v * w_v[:, :, None]).sum(axis=1) * (value / m)
        phi[:, distinct] += share
    return phi


def log_odds(values: np.ndarray, paths: Sequence[TreePath]) -> np.ndarray:
    """Model log-odds of each row: the sum of the values of the leaves it reaches."""
    out = np.zeros(values.shape[0])
    for p in paths:
        hit = np.ones(values.shape[0], dtype=bool)
        for f, t, goes_left in p.tests:
            hit &= (values[:, f] <= t) == goes_left
        out += np.where(hit, p.value, 0.0)
    return out


def background_sample(rows: DataFrame, size: int, seed: int = 0, key: str = "hadm_id") -> np.ndarray:
    """A repeatable random sample of ``size`` rows' ``features`` (the sample is the feature)."""
    picked = rows.select("features", F.xxhash64(F.col(key), F.lit(seed)).alias("_r")) \
        .orderBy("_r").limit(size).collect()
    return np.array([list(r.features) for r in picked], dtype=np.float64)


def tree_attributions(rows: DataFrame, model, background: np.ndarray, feature_names: Sequence[str],
                      key: str = "hadm_id") -> DataFrame:
    """(key, feature, attribution, base_value) for every row of ``rows`` and every feature.

    ``base_value`` is the background mean log-odds; a row's attributions sum
    to its log-odds minus it.
    """
    paths = boosted_tree_paths(model)
    compiled = _compiled(paths)
    base = float(log_odds(background, paths).mean())
    names = list(feature_names)

    def explain(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array(pdf["features"].tolist(), dtype=np.float64)
            phi = shapley_matrix(x, background, compiled)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), len(names)),
                "feature": np.tile(names, len(pdf)),
                "attribution": phi.reshape(-1),
                "base_value": base,
            })

    schema = f"{key} bigint, feature string, attribution double, base_value double"
    return rows.select(key, "features").mapInPandas(explain, schema)


def pattern_matrix(x: np.ndarray, z: np.ndarray, paths: Sequence[tuple]) -> np.ndarray:
    """The values of ``shapley_matrix`` for compiled ``paths``, computed once for each pattern of rows.

    On a path, rows matter only by the features whose tests they fail. An
    explained row that fails b of them and a background row that fails a earn
    something only if they fail different ones, and then the same for each.
    """
    phi, depth = np.zeros(x.shape), max((len(p[4]) for p in paths), default=0)
    fact = [math.factorial(i) for i in range(depth + 1)]
    gain, loss = np.zeros((2, depth + 1, depth + 1))
    for b in range(depth + 1):
        for a in range(depth + 1 - b):
            gain[b, a] = fact[a - 1] * fact[b] / fact[a + b] if a else 0.0
            loss[b, a] = fact[a] * fact[b - 1] / fact[a + b] if b else 0.0
    both = np.concatenate([x, z])
    for value, feats, thr, left, distinct, slot in paths:
        if not len(feats) or not value:
            continue
        fails = ~_follows(both, feats, thr, left, slot, len(distinct))
        codes = fails @ (1 << np.arange(len(distinct)))
        _, first_x, own = np.unique(codes[: len(x)], return_index=True, return_inverse=True)
        _, first_z, times = np.unique(codes[len(x) :], return_index=True, return_counts=True)
        fail_x, fail_z = fails[first_x].astype(float), fails[len(x) + first_z].astype(float)
        b, a = fail_x.sum(1).astype(int), fail_z.sum(1).astype(int)
        i, j = np.nonzero((codes[first_x][:, None] & codes[len(x) + first_z]) == 0)
        earned, lost = np.zeros((2, len(b), len(a)))
        earned[i, j], lost[i, j] = gain[b[i], a[j]] * times[j], loss[b[i], a[j]] * times[j]
        phi[:, distinct] += ((earned @ fail_z - fail_x * lost.sum(1)[:, None]) * (value / len(z)))[own]
    return phi


def forest_attributions(rows: DataFrame, model, feature_names: Sequence[str], key: str = "hadm_id",
                        block_rows: int = 2_000) -> DataFrame:
    """(key, feature, attribution) of the class-1 probability, with all of ``rows`` as the background.

    Rows are dealt into blocks, and each block meets every other as background
    in several tasks, each for a part of the trees' paths. So no task
    or driver holds all rows, and few rows keep many tasks busy, too.
    """
    total = rows.count()
    blocks = 1 + total // block_rows
    path_groups = max(4, 64 // blocks**2)
    compiled, names = _compiled(forest_paths(rows.sparkSession, model)), list(feature_names)
    own = rows.select(F.col(key).cast("bigint").alias(key), "features", F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_own"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    group = F.explode(F.sequence(F.lit(0), F.lit(path_groups - 1))).alias("_paths")
    by = ["_own", "_other", "_paths"]
    explained = own.select("*", every.alias("_other")).select("*", group)
    background = own.select("features", F.col("_own").alias("_other"), every.alias("_own")).select("*", group)
    # One partition for each group, as every group takes long.
    explained, background = (side.repartition(blocks * blocks * path_groups, *by).groupBy(*by) for side in (explained, background))

    def explain(group: tuple, x: pd.DataFrame, z: pd.DataFrame) -> pd.DataFrame:
        if x.empty or z.empty:
            return pd.DataFrame({key: [], "parts": []})
        phi = pattern_matrix(np.array(x["features"].tolist(), float), np.array(z["features"].tolist(), float), compiled[group[2]::path_groups])
        return pd.DataFrame({key: x[key], "parts": list(phi * len(z))})

    parts = explained.cogroup(background).applyInPandas(explain, f"{key} bigint, parts array<double>")
    parts = parts.select(key, F.posexplode("parts").alias("_pos", "part")).groupBy(key, "_pos").agg(
        (F.sum("part") / F.lit(float(max(1, total)))).alias("attribution"))
    return parts.select(key, F.get(F.array(*map(F.lit, names)), F.col("_pos")).alias("feature"), "attribution")


def pattern_shares(width: int) -> np.ndarray:
    """Shapley share of each feature of a path for an explained and a background row, by their patterns.

    A row's pattern has bit i set if the row satisfies all tests of the path's i-th feature.
    """
    codes = np.arange(1 << width)
    bits = (codes[:, None] >> np.arange(width)) & 1 == 1
    own, other = bits[:, None] & ~bits[None], ~bits[:, None] & bits[None]
    a, b = own.sum(2), other.sum(2)
    fact = np.array([math.factorial(i) for i in range(width + 1)], float)
    reach = (codes[:, None] | codes[None]) == (1 << width) - 1
    gain = np.where(reach, fact[np.maximum(a - 1, 0)] * fact[b] / fact[a + b], 0.0)
    loss = np.where(reach, fact[a] * fact[np.maximum(b - 1, 0)] / fact[a + b], 0.0)
    return own * gain[:, :, None] - other * loss[:, :, None]


def boosted_attributions(rows: DataFrame, model, key: str = "hadm_id") -> DataFrame:
    """(key, attributions array<double>) of the log-odds of boosted trees, with all of ``rows`` as the background.

    On a path, rows matter only by their pattern: which of the path's features
    they satisfy.  One pass over ``rows`` counts the patterns, at most 2^depth
    for each path; a second looks up what each row's own pattern earns against
    them.  So the work grows with the rows, not with their pairs.
    """
    paths = [p for p in _compiled(boosted_tree_paths(model)) if len(p[1])]

    def patterns(values: np.ndarray, path: tuple) -> np.ndarray:
        _, feats, thr, left, distinct, slot = path
        return _follows(values, feats, thr, left, slot, len(distinct)) @ (1 << np.arange(len(distinct)))

    def count(batches):
        totals = [np.zeros(1 << len(p[4]), np.int64) for p in paths]
        for pdf in batches:
            values = np.array(pdf["features"].tolist(), float)
            if len(values):
                for total, path in zip(totals, paths):
                    total += np.bincount(patterns(values, path), minlength=len(total))
        for k, total in enumerate(totals):
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"path": k, "pattern": seen, "n": total[seen]})

    rows = rows.select(key, "features")
    found = rows.select("features").mapInPandas(count, "path int, pattern int, n bigint")
    found = found.groupBy("path", "pattern").agg(F.sum("n").alias("n")).toPandas()
    background = [np.zeros(1 << len(p[4])) for p in paths]
    for path, pattern, n in found.itertuples(index=False):
        background[path][pattern] = n
    shares = {width: pattern_shares(width) for width in {len(p[4]) for p in paths}}
    earned = [p[0] * np.einsum("xzi,z->xi", shares[len(p[4])], n / max(1.0, n.sum())) for p, n in zip(paths, background)]

    def explain(batches):
        for pdf in batches:
            if len(pdf):
                values = np.array(pdf["features"].tolist(), float)
                phi = np.zeros(values.shape)
                for path, table in zip(paths, earned):
                    phi[:, path[4]] += table[patterns(values, path)]
                yield pd.DataFrame({key: pdf[key], "attributions": list(phi)})

    return rows.mapInPandas(explain, f"{key} bigint, attributions array<double>")
