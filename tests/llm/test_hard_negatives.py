"""Hard negatives against a brute-force search."""

import numpy as np
import pytest

from cohortspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score double, part int"


def expected(rows, every, scale, percent):
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) by scoring all pairs."""
    used = [(i, [int(np.floor(scale * x)) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()]
    want = []
    for at, (anchor, v, own) in enumerate(used):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, label) for k, (i, w, label) in enumerate(used) if k != at and len(w) == len(v))
        for high, positive, _ in [s for s in scored if s[2] == own][:5]:
            near = [s for s in scored if s[2] != own and percent * -high <= 100 * -s[0] <= 100 * -high][:5]
            want += [(anchor, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(want)


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_hard_negatives_are_exact(spark, monkeypatch, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 6))
    rows = [(k, (centres[k % 4] + spread * rng.normal(size=6)).tolist(), int(k % 4 if k % 5 else (k + 1) % 4)) for k in range(500)]
    # Many equal vectors, in two labels, and rows that take no part or have nothing near.
    rows += [(500 + k, [1.0] * 6, k % 2) for k in range(80)] + [(600, [0.0] * 6, 1), (610, [-1.0] * 6, 1), (620, [1.0, 2.0], 1), (621, [2.0, 2.0], 1), (622, [1.5, 2.0], 2)]
    rows += [(10, [0.5] * 6, 1), (20, [float("inf")] * 6, 1), (630, None, 1), (640, [1.0, None] * 3, 1), (650, [float("nan")] * 6, 1), (660, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "BUCKET", 32)
    found = hard_negatives.hard_negatives(spark.createDataFrame([(*r, 0.5, 1) for r in rows], SCHEMA), every=10)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 256, 80)


def test_few_buckets_are_scored_in_full():
    """Most vectors lie outside the feasible ranges of a demanding search."""
    rng = np.random.default_rng(2)
    exact = (rng.normal(size=(1000, 8)) * 100).astype(np.int64)
    lengths = np.sqrt((exact**2).sum(1).astype(float))
    bucket = hard_negatives.Bucket(exact, np.arange(1000), lengths)
    direction = exact[7] / lengths[7]
    near = bucket.feasible(direction, np.argsort(-np.abs(direction))[:3], 0.9)
    cosines = exact @ direction / lengths
    assert set(np.flatnonzero(cosines >= 0.9)) <= set(near) and 7 in near and len(near) < 100


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_positives_are_searched_once(spark):
    found = hard_negatives.hard_negatives(spark.createDataFrame([(0, [1.0], 1, 0.5, 1)], SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 2  # one search for positives, one for negatives


def test_vectors_are_not_converted_to_be_filtered(spark):
    found = hard_negatives.hard_negatives(spark.createDataFrame([(0, [1.0], 1, 0.5, 1)], SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("transform(" in line for line in plan)
    assert not any("Filter" in line and "transform(" in line for line in plan)
