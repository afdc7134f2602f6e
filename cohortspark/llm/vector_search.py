"""Exact search for the largest inner products with vector-approximation files.

Vectors are cut into blocks. A block keeps, beside its exact vectors, the cell
of a coarse grid that each component falls into. For a query, the cells bound
every inner product from both sides; exact vectors are read in order of their
upper bounds until no bound can reach the k-th best exact score any more.
Queries come in blocks, too, and each block of vectors meets each block of
queries in one task of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 2_048
#: Cells for each component of a vector.
CELLS = 64
CHUNK = 128


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def best(bounds: np.ndarray, slack: float, exact: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best vectors; ``bounds`` are upper bounds, at most ``slack`` above the score."""
    if len(bounds) > k:
        near = np.flatnonzero(bounds >= np.partition(bounds, len(bounds) - k)[len(bounds) - k] - slack)
    else:
        near = np.arange(len(bounds))
    near = near[np.argsort(-bounds[near], kind="stable")]
    near = near[bounds[near] > -np.inf]
    scores = np.zeros(0, np.int64)
    while len(scores) < len(near):
        if len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > bounds[near[len(scores)]]:
            break
        scores = np.r_[scores, exact[near[len(scores) : len(scores) + CHUNK]] @ query]
    near = near[: len(scores)]
    order = np.lexsort((ids[near], -scores))[:k]
    return near[order], scores[order]


def nearest(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best vectors of a block for each query of a block."""

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if block.num_rows and queries.num_rows:
            width = block["width"][0].as_py()
            exact, asked = matrix(block["v"], width), matrix(queries["v"], width)
            ids, copies = block["vec_id"].to_numpy(), block["copy"].to_numpy()
            own, own_copy = queries["vec_id"].to_numpy(), queries["copy"].to_numpy()
            reach = float(np.abs(exact.astype(float)).max(initial=1)) * float(np.abs(asked.astype(float)).max(initial=1)) * max(1, width)
            kind, error = (np.float32, 0.0) if reach < 1 << 22 else (np.float64, reach * 1e-12)
            low, high = exact.min(0), exact.max(0)
            step = (high - low) // CELLS + 1
            corners = ((exact - low) // step * step + low).astype(kind).T.copy()
            # A component lies at most step - 1 above the corner of its cell.
            above = np.maximum(asked, 0).astype(float) @ (step - 1.0) + error
            slack = np.abs(asked).astype(float) @ (step - 1.0) + 2 * error
            for first in range(0, len(asked), CHUNK):
                bounds = asked[first : first + CHUNK].astype(kind) @ corners
                bounds += above[first : first + CHUNK, None].astype(kind)
                for i, row in enumerate(bounds, first):
                    row[(ids == own[i]) & (copies == own_copy[i])] = -np.inf
                    at, scores = best(row, slack[i], exact, ids, asked[i], k)
                    found.append(np.c_[np.full(len(at), own[i]), np.full(len(at), own_copy[i]), ids[at], scores])
        rows = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        return pa.table({n: rows[:, c] for c, n in enumerate(("query_id", "query_copy", "vec_id", "score"))})

    return search


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector, or a component, is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_products(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with the other rows of ``vectors``.

    Queries are the rows of ``vectors`` (vec_id, embedding) whose id is
    divisible by ``every``. Equal scores go by smaller id. Components count as
    floor(scale * x). Null vectors, those with null or non-finite components
    and rows without an id take no part; vectors meet those of their own length
    only. Rows that repeat an id are vectors, and queries, of their own. Scores
    beyond 64 bits wrap. An empty table gives no rows.
    """
    rows = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("v")).where("vec_id is not null and v is not null")
    twin = F.row_number().over(Window.partitionBy("vec_id").orderBy("v"))
    rows = rows.select(F.col("vec_id").cast("long"), twin.cast("long").alias("copy"), "v", F.size("v").alias("width"))
    asked = F.col("vec_id") % every == 0
    total = vectors.agg(F.count("*").alias("all"), F.count_if(asked).alias("asked")).first()
    blocks, parts = 1 + total["all"] // BLOCK_VECTORS, 1 + total["asked"] // BLOCK_QUERIES

    def dealt(name: str, count: int, other: str, others: int) -> list[Column]:
        return [F.pmod(F.hash("vec_id", "copy"), F.lit(count)).alias(name), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    left = rows.select("*", *dealt("block", blocks, "part", parts))
    right = rows.where(asked).select("*", *dealt("part", parts, "block", blocks))
    keys = ["width", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        nearest(k), "query_id long, query_copy long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
