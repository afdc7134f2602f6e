"""Verbatim benchmark passages in training texts, found with suffix arrays.

Each task sorts the suffixes of its training texts, cut to the width of a
window, and looks up every benchmark window by binary search. Windows that
continue each other are joined to the longest match. Suffixes that leave the
benchmark's vocabulary before the narrowest window ends can't match and are not
sorted. A task holds the array of a few megabytes of text at a time, so memory
doesn't depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import settle
from cohortspark.llm.word_arrays import NOT_ALPHANUMERIC, slices, words

WIDTH = 10
#: Benchmark text that one pass over the corpus looks for; larger benchmarks take several passes.
PASS_BYTES = 64_000_000
MATCHES = "n_words long, matches array<struct<item_id: string, start: int, stop: int, item_start: int>>"


def rows_of(ids: np.ndarray, at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ``length`` word ids from each position on, padded with 0, as byte strings that sort like the ids."""
    taken = np.zeros((len(at), WIDTH), ">u4")
    for k in range(WIDTH):
        use = length > k
        taken[use, k] = ids[at[use] + k]
    return taken.view(f"V{4 * WIDTH}").ravel()


class BenchmarkIndex:
    """The distinct windows of benchmark items: ``WIDTH`` words each, or a whole shorter item."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array) -> None:
        found = [words(data, offsets, NOT_ALPHANUMERIC) for data, offsets in slices(texts)]
        hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64)
        sizes = np.concatenate([np.diff(b) for _, b in found]) if found else np.zeros(0, np.int64)
        self.item_ids = item_ids
        self.vocabulary, ids = np.unique(hashes, return_inverse=True)
        item = np.repeat(np.arange(len(sizes)), sizes)
        self.offset = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = np.minimum(sizes[item], WIDTH)
        starts = np.flatnonzero(self.offset + width <= sizes[item])
        self.item, self.offset, self.width = item[starts], self.offset[starts], width[starts]
        self.low = rows_of(ids + 1, starts, self.width)
        high = self.low.view(">u4").reshape(-1, WIDTH).copy()
        high[np.arange(WIDTH) >= self.width[:, None]] = 0xFFFFFFFF
        self.high = high.view(self.low.dtype).ravel()

    def matches(self, hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(item, first word, word after the last, first word in the item) of the longest matches in a run of texts."""
        none = (np.zeros(0, np.int64),) * 4
        if not len(self.low) or not len(hashes):
            return none
        ids = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[ids] == hashes, ids + 1, 0)
        # The next word outside the vocabulary, or the next text, ends a suffix.
        stops = np.unique(np.r_[np.flatnonzero(ids == 0), before[1:]])
        position = np.arange(len(ids))
        length = np.minimum(stops[np.searchsorted(stops, position, "right") - (ids == 0)] - position, WIDTH)
        suffixes = np.flatnonzero((ids > 0) & (length >= self.width.min()))
        if not len(suffixes):
            return none
        keys = rows_of(ids, suffixes, length[suffixes])
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        times = last - first
        window = np.repeat(np.arange(len(times)), times)
        at = suffixes[np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times) + first[window]]
        item, offset, width = self.item[window], self.offset[window], self.width[window]
        order = np.lexsort((at, at - offset, item))
        item, offset, width, at = item[order], offset[order], width[order], at[order]
        if not len(at):
            return none
        # Windows of one item that follow each other word by word are one match, inside one text.
        text = np.searchsorted(before, at, "right")
        joined = (item[1:] == item[:-1]) & (at[1:] == at[:-1] + 1) & (offset[1:] == offset[:-1] + 1) & (text[1:] == text[:-1])
        heads = np.flatnonzero(np.r_[True, ~joined])
        tails = np.r_[heads[1:], len(at)] - 1
        return item[heads], at[heads], at[tails] + width[tails], offset[heads]


def search(index: BenchmarkIndex) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for data, offsets in slices(texts):
            hashes, before = words(data, offsets, NOT_ALPHANUMERIC)
            item, start, stop, item_start = index.matches(hashes, before)
            row = np.searchsorted(before, start, "right") - 1
            rows: list[list[dict]] = [[] for _ in range(len(before) - 1)]
            for r, i, a, b, c in zip(row.tolist(), item.tolist(), (start - before[row]).tolist(), (stop - before[row]).tolist(), item_start.tolist()):
                rows[r].append({"item_id": index.item_ids[i], "start": a, "stop": b, "item_start": c})
            sizes.append(np.diff(before))
            found += rows
        place = pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("item_start", pa.int32())])
        sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(place))], ["n_words", "matches"])

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` as struct ``doc``, its number of words and its longest ``matches`` with items of ``benchmark``.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, compared in lower case (A-Z). A match has ``WIDTH`` words or
    more, or is a whole shorter item. Texts without words, null or empty, have
    no matches, and items without words match nothing. Matches of an item
    without an id have a null ``item_id``. An empty table gives no rows.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // pass_bytes
    found = docs.select(F.struct("*").alias("doc"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow().combine_chunks()
        index = BenchmarkIndex(part["item_id"].to_pylist(), part["text"])
        here = F.arrow_udf(search(index), MATCHES)("doc.text")
        if k == 0:
            found = found.select("doc", here.alias("m")).select("doc", "m.n_words", "m.matches")
        else:
            found = settle(found).select("doc", "n_words", "matches", here.alias("m"))
            found = found.select("doc", "n_words", F.concat("matches", "m.matches").alias("matches"))
    return found


def words_hit(matches: Column) -> Column:
    """How many words lie inside any of the ``matches``."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["stop"] - F.greatest(seen["end"], span["start"]))
        return F.struct(F.greatest(seen["end"], span["stop"]).alias("end"), (seen["n"] + new).alias("n"))

    return F.when(F.size(matches) == 0, F.lit(0)).otherwise(F.aggregate(spans, start, add, lambda seen: seen["n"])).cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each row of ``docs``: words, words inside benchmark passages, and the items found, with a digest of their ids."""
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches")["item_id"], lambda i: i.isNotNull())))
    found = benchmark_matches(docs.select("doc_id", "text"), benchmark)
    found = found.select("doc.doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    return benchmark_matches(docs, benchmark).where(F.size("matches") == 0).select("doc.*")
