"""k-nearest-neighbour imputation of the tabular features.

Each NULL cell gets the mean of that column over the k nearest training
rows that have the column.  Distances use only the columns present in both
rows, scaled up to the full width:

    d^2(q, t) = (D / m) * sum over shared columns of (q_j - t_j)^2

where D is the number of columns and m the number of shared ones.  A donor
must share at least one column with the row, and a row never donates to
itself.  With no donor the cell gets the column's training mean, and 0 when
the column has no training value at all.

Plan shape: rows to impute and donors are dealt into blocks by hash.  Each
block of rows meets each block of donors in one task, by shuffle, and keeps
its best k per (row, column); the candidates are merged by (distance, donor
key), with a top-k in every task before the last shuffle.  So no step holds
more than two blocks, and the result is exact for any number of donors; the
work is quadratic, as exact search is.
``knn_impute_sampled`` bounds the donors to a repeatable random sample for
very large training sets.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.ordering import hash_rank

CANDIDATE_SCHEMA = "qid long, col int, d2 double, donor long, value double"


def donor_terms(d: np.ndarray) -> np.ndarray:
    """Which columns each donor has, its squares and its values, one below the other; computed once for all rows that meet the donors."""
    known = ~np.isnan(d.T)
    values = np.where(known, d.T, 0.0)
    return np.concatenate([known, values * values, values]).astype(np.float64)


def nan_euclidean_sq(q: np.ndarray, terms: np.ndarray, tile: int = 2_048) -> np.ndarray:
    """Scaled squared distances of the rows of ``q`` to the donors of ``terms``, in tiles that fit the processor's cache."""
    width = q.shape[1]
    known, values = (~np.isnan(q)).astype(np.float64), np.where(np.isnan(q), 0.0, q)
    factors = np.concatenate([values * values, known, -2.0 * values], axis=1)
    d2 = np.empty((len(q), terms.shape[1]))
    for low in range(0, terms.shape[1], tile):
        part, out = terms[:, low:low + tile], d2[:, low:low + tile]
        shared = known @ part[:width]
        np.maximum(factors @ part, 0.0, out=out)
        out *= width / np.maximum(shared, 1.0)
        out[shared == 0] = np.inf
    return d2


def exact_sq(q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """The same distances from direct differences; ``d`` holds a few donors for one row, or for each row of ``q``."""
    diff = d - q[..., None, :]
    m = (~np.isnan(diff)).sum(axis=-1)
    s = np.nansum(diff * diff, axis=-1)
    return np.where(m > 0, s * (q.shape[-1] / np.maximum(m, 1)), np.inf)


def nearest_with_value(d2: np.ndarray, q: np.ndarray, dids: np.ndarray, d: np.ndarray, cols: np.ndarray, k: int) -> list[np.ndarray]:
    """(column, donor number, distance) of the k nearest donors that have a value in each of ``cols``, for one row; distances equal but for rounding are compared exactly."""
    found = []
    for c in cols:
        idx = np.nonzero(~np.isnan(d[:, c]) & np.isfinite(d2))[0]
        if idx.size > k:
            kth = np.partition(d2[idx], k - 1)[k - 1]
            idx = idx[d2[idx] <= kth * (1 + 1e-9) + 1e-12]
        exact = exact_sq(q, d[idx])
        order = np.lexsort((dids[idx], exact))[:k]
        found.append((np.full(order.size, c), idx[order], exact[order]))
    return [np.concatenate(part) for part in zip(*found)]


def local_candidates(
    qids: np.ndarray, q: np.ndarray, dids: np.ndarray, d: np.ndarray, k: int, block: int = 128, near: int = 64
) -> pd.DataFrame:
    """Best k donors of this donor chunk for every NULL cell of every query row.

    The ``near`` nearest donors of a row are found once and serve all its NULL
    cells. Donors as far away as the last of these are looked up as well where they
    could count, and all donors for columns that fewer than k of the nearest have.
    """
    out, terms = [], donor_terms(d)
    for start in range(0, len(qids) if len(dids) else 0, block):
        qb, idb = q[start:start + block], qids[start:start + block]
        d2 = nan_euclidean_sq(qb, terms)
        d2[idb[:, None] == dids[None, :]] = np.inf
        take = min(near, len(dids))
        top = np.argpartition(d2, take - 1, axis=1)[:, :take]
        rough = np.take_along_axis(d2, top, axis=1)
        # Donors left out are at least this far away.
        bound = rough.max(axis=1) if take < len(dids) else np.full(len(qb), np.inf)
        exact = np.where(np.isfinite(rough), exact_sq(qb, d[top]), np.inf)
        order = np.lexsort((dids[top], exact), axis=1)
        top, rough, exact = (np.take_along_axis(x, order, axis=1) for x in (top, rough, exact))
        usable = ~np.isnan(d[top]) & np.isfinite(exact)[:, :, None] & np.isnan(qb)[:, None, :]
        place = usable.cumsum(axis=1)
        chosen = usable & (place <= k)
        farthest = np.where(chosen, rough[:, :, None], 0.0).max(axis=1)
        done = np.isinf(bound)[:, None] | ((place[:, -1] >= k) & (farthest * (1 + 1e-9) + 1e-12 < bound[:, None]))
        r, at, c = np.nonzero(chosen & done[:, None, :])
        out.append((idb[r], c, exact[r, at], top[r, at]))
        for r in np.nonzero((np.isnan(qb) & ~done).any(axis=1))[0]:
            left = np.isnan(qb[r]) & ~done[r]
            tied = left & (place[r, -1] >= k)
            reach = d2[r] <= farthest[r][tied].max(initial=0.0) * (1 + 1e-9) + 1e-12
            for cols, among in ((tied, np.nonzero(reach)[0]), (left & ~tied, np.arange(len(dids)))):
                if cols.any():
                    c, idx, distance = nearest_with_value(d2[r, among], qb[r], dids[among], d[among], np.nonzero(cols)[0], k)
                    out.append((np.full(len(c), idb[r]), c, distance, among[idx]))
    qid, col, d2, donor = (np.concatenate(part) for part in zip(*out)) if out else np.zeros((4, 0), np.int64)
    return pd.DataFrame({"qid": qid.astype("int64"), "col": col.astype("int32"), "d2": d2.astype("float64"),
                         "donor": dids[donor].astype("int64"), "value": d[donor, col].astype("float64")})


def _as_matrix(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    return pdf[list(cols)].to_numpy(dtype=np.float64, na_value=np.nan)


def block_counts(rows: int, donors: int, chunk_rows: int) -> tuple[int, int]:
    """Into how many blocks rows and donors are dealt: ``chunk_rows`` donors meet a quarter as many rows, since a row's candidates take far more memory than a donor."""
    return tuple(math.ceil(max(1, n) / size) for n, size in ((rows, max(1, chunk_rows // 4)), (donors, chunk_rows)))


def knn_candidates(
    rows: DataFrame, donors: DataFrame, cols: Sequence[str], key: str, k: int, chunk_rows: int
) -> DataFrame:
    """Per (row key, column index): the k nearest donors' (distance, key, value), merged over blocks."""
    cols = list(cols)
    values = [F.col(c).cast("double").alias(c) for c in cols]
    query = rows.where(" OR ".join(f"`{c}` IS NULL" for c in cols)).select(F.col(key).alias("_id"), *values)
    given = donors.select(F.col(key).alias("_id"), *values)
    row_blocks, donor_blocks = block_counts(rows.count(), donors.count(), chunk_rows)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def best(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return local_candidates(queries["_id"].to_numpy(dtype=np.int64), _as_matrix(queries, cols),
                                block["_id"].to_numpy(dtype=np.int64), _as_matrix(block, cols), k)

    left = dealt(query, "_rows", row_blocks, "_donors", donor_blocks).groupBy("_rows", "_donors")
    right = dealt(given, "_donors", donor_blocks, "_rows", row_blocks).groupBy("_rows", "_donors")
    cands = left.cogroup(right).applyInPandas(best, CANDIDATE_SCHEMA)
    if donor_blocks == 1:
        return cands
    rank = F.row_number().over(Window.partitionBy("qid", "col").orderBy("d2", "donor"))
    return cands.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")


def column_means(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Training mean of each column (0 when it has no value); one row of at most len(cols) numbers."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in cols}


def apply_imputation(df: DataFrame, cands: DataFrame, cols: Sequence[str], key: str, means: dict) -> DataFrame:
    """Fill NULL cells from candidate means, then training means."""
    filled = cands.groupBy("qid", "col").agg(F.avg("value").alias("v")).groupBy("qid").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "v"))).alias("_fill"))
    joined = df.join(filled.withColumnRenamed("qid", key), key, "left")
    return joined.select(
        key,
        *[F.coalesce(F.col(c).cast("double"), F.element_at(F.col("_fill"), F.lit(i)),
                     F.lit(float(means[c]))).alias(c) for i, c in enumerate(cols)],
    )


def knn_impute(
    train: DataFrame, df: DataFrame, cols: Sequence[str], key: str = "hadm_id", k: int = 5,
    chunk_rows: int = 20_000,
) -> DataFrame:
    """Exact k-NN imputation of ``cols`` in ``df`` from donors in ``train``: (key, *cols) as doubles."""
    cols = list(cols)
    donors = train.select(key, *cols)
    cands = knn_candidates(df, donors, cols, key, k, chunk_rows)
    return apply_imputation(df, cands, cols, key, column_means(train, cols))


def knn_impute_sampled(
    train: DataFrame, df: DataFrame, cols: Sequence[str], key: str = "hadm_id", k: int = 5,
    max_donors: int = 50_000, seed: int = 0,
) -> DataFrame:
    """k-NN imputation against a repeatable random sample of at most ``max_donors`` training rows.

    The sample has a fixed size, so each query row does
    O(max_donors) work however large the training set grows.  Neighbours are
    exact within the sample; column means for the fallback use all training rows.
    """
    cols = list(cols)
    ranked = hash_rank(train.select(key, *cols), [key], f"donors:{seed}", rank_col="_r")
    donors = ranked.where(F.col("_r") < max_donors).drop("_r")
    cands = knn_candidates(df, donors, cols, key, k, 20_000)
    return apply_imputation(df, cands, cols, key, column_means(train, cols))
