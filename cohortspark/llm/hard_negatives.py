"""Hard negatives for contrastive training, found exactly by pruning single coordinates.

For each anchor, its positives are the nearest rows of its own label, and the
hard negatives of a positive are the rows of other labels that score almost,
but not quite, as high as the positive.

Both are searches for the best scores in an interval. Vectors are cut into
blocks, and a block sorts its vectors by length into buckets. A bucket keeps,
for each coordinate, the sorted list of the values of its directions (vectors
scaled to length 1). A score of at least ``low`` bounds the angle between the
anchor and a vector of the bucket, and so the value of each coordinate: the
lists give the vectors in the feasible range of the anchor's largest
coordinates. Only vectors in all of these ranges are scored exactly. Buckets
too short to reach ``low`` at all end the search of their block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.vector_search import matrix, whole_numbers

BLOCK_VECTORS, BLOCK_ANCHORS = 16_384, 2_048
BUCKET = 1_024
#: Coordinates of an anchor whose feasible ranges are intersected.
FOCUS = 3
#: Added to angles in radians, far above the rounding error of an arccosine.
SLACK = 1e-6
KEYS = ["width", "block", "part"]


class Bucket:
    """Vectors of similar length with a sorted list of values for each coordinate."""

    def __init__(self, exact: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> None:
        self.rows, self.longest = rows, float(lengths.max())
        self.directions = (exact[rows] / np.maximum(lengths, 1.0)[:, None]).T.copy()
        self.order = np.argsort(self.directions, axis=1)
        self.values = np.take_along_axis(self.directions, self.order, 1)

    def feasible(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose cosine with ``direction`` may reach ``cosine``, by their values in the ``focus`` coordinates."""
        angle, reach = np.arccos(np.minimum(1, np.maximum(-1, direction[focus]))), np.arccos(min(1.0, cosine)) + SLACK
        low, high = np.cos(np.minimum(np.pi, angle + reach)) - SLACK, np.cos(np.maximum(0, angle - reach)) + SLACK
        ends = [np.searchsorted(self.values[f], (a, b)) for f, a, b in zip(focus, low, high)]
        shortest = min(range(len(focus)), key=lambda i: ends[i][1] - ends[i][0])
        near = self.order[focus[shortest], slice(*ends[shortest])]
        for i, f in enumerate(focus):
            if i != shortest:
                values = self.directions[f, near]
                near = near[(values >= low[i]) & (values <= high[i])]
        return self.rows[near]


class Block:
    """Whole-number vectors with their ids and labels, in buckets of falling length."""

    def __init__(self, table: pa.Table) -> None:
        self.exact = matrix(table["v"], table["width"][0].as_py())
        self.ids, self.copies, self.labels = (table[c].to_numpy() for c in ("vec_id", "copy", "label"))
        lengths = np.sqrt((self.exact.astype(float) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.buckets = [Bucket(self.exact, rows, lengths[rows]) for rows in np.split(order, range(BUCKET, len(order), BUCKET))]
        self.largest = float(np.abs(self.exact.astype(float)).max(initial=1))
        self.floats = self.exact.astype(np.float32)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, k: int, bands: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each band (low, high), rows and scores of the ``k`` best ``allowed`` vectors that score within it; equal scores go by id."""
        length = float(np.sqrt((anchor.astype(float) ** 2).sum()))
        direction = anchor / max(length, 1.0)
        focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
        reach = self.largest * float(np.abs(anchor.astype(float)).max(initial=1)) * max(1, len(anchor))
        # Sums below 2**24 are exact as 32-bit floats, which multiply much faster than integers.
        exact, asked = (self.floats, anchor.astype(np.float32)) if reach < 1 << 24 else (self.exact, anchor)
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(bands)
        least = [low for low, _ in bands]
        for bucket in self.buckets:
            low, near = min(least), bucket.rows
            if low > 0 and reach < 1 << 62:
                if low > length * bucket.longest * (1 + SLACK):
                    break
                near = bucket.feasible(direction, focus, low / (length * bucket.longest))
            near = near[allowed[near]]
            scores = (exact.take(near, axis=0) @ asked).astype(np.int64)
            high_enough = scores >= low
            near, scores = near[high_enough], scores[high_enough]
            for i, (_, high) in enumerate(bands if len(near) else ()):
                inside = (scores >= least[i]) & (scores <= high)
                if not inside.any():
                    continue
                rows, found = np.concatenate([kept[i][0], near[inside]]), np.concatenate([kept[i][1], scores[inside]])
                top = np.lexsort((self.ids[rows], -found))[:k]
                kept[i] = rows[top], found[top]
                if len(top) == k:
                    least[i] = found[top[-1]]
        return kept


def pairs_of_blocks(search: Callable[[Block, dict], Iterator[tuple]], names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A cogroup function: the rows that ``search`` yields for each anchor in a block of vectors."""

    def run(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and anchors.num_rows:
            block = Block(vectors)
            asked = matrix(anchors["v"], anchors["width"][0].as_py())
            rest = anchors.drop_columns(["v"]).to_pylist()
            found = [row for vector, anchor in zip(asked, rest) for row in search(block, anchor | {"v": vector})]
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return run


def positives_in(k: int) -> Callable[[Block, dict], Iterator[tuple]]:
    def search(block: Block, anchor: dict) -> Iterator[tuple]:
        own = (block.ids == anchor["vec_id"]) & (block.copies == anchor["copy"])
        [(rows, scores)] = block.best(anchor["v"], (block.labels == anchor["label"]) & ~own, k, [(-np.inf, np.inf)])
        for row, score in zip(rows, scores):
            yield anchor["vec_id"], anchor["copy"], block.ids[row], score

    return search


def negatives_in(k: int, percent: int) -> Callable[[Block, dict], Iterator[tuple]]:
    def search(block: Block, anchor: dict) -> Iterator[tuple]:
        # Positives of equal score share their negatives; below zero, the band is empty.
        bands = [(-(-percent * high // 100), high) for high in {p["score"] for p in anchor["positives"]} if high >= 0]
        found = block.best(anchor["v"], block.labels != anchor["label"], k, bands) if bands else []
        for (_, high), (rows, scores) in zip(bands, found):
            for positive in (p for p in anchor["positives"] if p["score"] == high):
                for row, score in zip(rows, scores):
                    yield anchor["vec_id"], anchor["copy"], positive["rank"], positive["positive_id"], high, block.ids[row], score

    return search


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, scale: int = 256, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    Anchors are the rows whose id is divisible by ``every``; a score is the
    inner product with the anchor, of components counted as floor(scale * x).
    An anchor's positives are the best ``positives`` other rows of its label.
    A positive's negatives are the best ``negatives`` rows of other labels that
    score from ``percent`` percent of its score up to its score. Equal scores
    go by smaller id. All rows are searched, and no pair is missed.

    Rows without an id, label or vector, and those with null or non-finite
    components, take no part; vectors meet those of their own length only. Rows
    that repeat an id count as rows of their own. A positive with a negative
    score has no negatives. Scores beyond 64 bits wrap. An empty table gives no
    rows.
    """
    rows = vectors.where("embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers(F.col("embedding"), scale).alias("v"))
    rows = rows.where("vec_id is not null and label is not null")
    twin = F.row_number().over(Window.partitionBy("vec_id").orderBy("v", "label"))
    rows = rows.select("vec_id", twin.cast("long").alias("copy"), "label", "v", F.size("v").alias("width"))
    # Before the numbering, this filter would convert the vectors of all rows again to find the anchors.
    rows = rows.where("v is not null")
    asked = F.col("vec_id") % every == 0
    total = vectors.agg(F.count("*").alias("all"), F.count_if(asked).alias("asked")).first()
    blocks, parts = 1 + total["all"] // BLOCK_VECTORS, 1 + total["asked"] // BLOCK_ANCHORS

    def dealt(name: str, count: int, other: str, others: int) -> list[Column]:
        return [F.pmod(F.hash("vec_id", "copy"), F.lit(count)).alias(name), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    def searched(anchors: DataFrame, search: Callable, names: list[str]) -> DataFrame:
        left = rows.select("*", *dealt("block", blocks, "part", parts))
        right = anchors.select("*", *dealt("part", parts, "block", blocks))
        right = right.toDF(*right.columns)  # columns of its own, so that Spark can tell the sides apart
        return left.groupBy(*KEYS).cogroup(right.groupBy(*KEYS)).applyInArrow(
            pairs_of_blocks(search, names), ", ".join(f"{n} long" for n in names))

    def first(found: DataFrame, keys: list[str], other: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), other))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    anchor = ["vec_id", "copy"]
    near = first(searched(rows.where(asked), positives_in(positives), [*anchor, "positive_id", "score"]), anchor, "positive_id", positives)
    near = near.groupBy(*anchor).agg(F.collect_list(F.struct("rank", "positive_id", "score")).alias("positives"))
    anchors = rows.where(asked).join(near, anchor)
    # The search hands on the positives: a join with them afterwards would search for them again.
    names = [*anchor, "place", "positive_id", "positive_score", "negative_id", "score"]
    found = first(searched(anchors, negatives_in(negatives, percent), names), [*anchor, "place"], "negative_id", negatives)
    return found.select(
        F.col("vec_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
