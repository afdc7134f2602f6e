"""Exact Jaccard join on word shingles by parity sketches.

A document is its set of distinct shingles (runs of five words). Two sets of
Jaccard similarity 0.75 or more differ in at most a third of the smaller one.

1. Shingles are dealt by hash into segments of a sketch; each segment holds
   the XOR of its shingles' hashes. A shingle that only one of two documents
   has changes one segment, so the number of unequal segments is at most the
   symmetric difference d, and by the pigeonhole principle linked documents
   share a segment among any d + 1 that both choose by one common order.
   The number of segments goes with a band of set sizes; documents near the
   upper end of a band send a sketch to the next band, too.
2. The order puts segments first that are rare among all documents, so that
   passages which many documents share hardly ever bring them together. The
   counts affect only speed: any order gives the same links.
3. Each document also has a bit sketch: the parity of its shingles per bit.
   The Hamming distance of two bit sketches is at most d, too, and drops most
   pairs that share a segment by a common passage.
4. The pairs left form candidate clusters. Inside a cluster all pairs are
   compared exactly, in blocks of bounded size; a block gives back only the
   links that hold its documents together, never all pairs.

Copies with equal sets are one class and are compared once. Sets are held as
48-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.components import connected_components, local_components
from cohortspark.llm.tables import lookup, settle
from cohortspark.llm.word_arrays import SLICE_BYTES, SPACES, mix, runs, slices, words

WORDS = 5
#: Shingles counted and sketch segments looked up in one task, and shingles and documents compared in one block.
TASK_SHINGLES = 8_000_000
TASK_SEGMENTS = 2_000_000
BLOCK_SHINGLES = 400_000
BLOCK_CLASSES = 1_000
#: Documents that share a segment are paired up to this number, or up to twice as many where the counts of frequent
#: shingles begin higher; more are candidates all together.
PAIRED = 12
#: The most frequent shingles whose counts each task knows; all others count as rare.
FREQUENT = 4_000_000
#: Steps in which the logarithm of a set's size is held.
SIZE_STEPS = 3_000
#: Texts below this number of shingles have a segment for each shingle.
SMALL = 256


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, sorted, and how many come before each row."""
    shingles, rows = runs(*words(data, offsets, SPACES), WORDS)
    keys = np.sort(packed(rows, shingles >> np.uint64(16)))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(48))


def packed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Row number and a 48-bit value as one sortable number; a slice of texts has few enough rows."""
    return (rows.astype(np.uint64) << np.uint64(48)) | values


def class_ids(shingles: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One 64-bit number for each set, equal for equal sets; 0 for empty ones."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))]
    return mix(sums[before[1:]] - sums[before[:-1]]).view(np.int64)


def bit_sketches(shingles: np.ndarray, before: np.ndarray) -> list[bytes]:
    """The parity of the shingles on each bit of a sketch of 2 to 4 bits for each shingle, a power of two."""
    sizes = np.diff(before)
    width = np.where(sizes > 0, 2 << np.ceil(np.log2(np.maximum(sizes, 4))).astype(np.int64), 0)
    starts = np.r_[0, np.cumsum(width)]
    place = mix(shingles) & np.repeat(width - 1, sizes).astype(np.uint64)
    bits = np.bincount(place.astype(np.int64) + np.repeat(starts[:-1], sizes), minlength=starts[-1]) & 1
    data, starts = np.packbits(bits.astype(np.uint8)).tobytes(), starts // 8
    return [data[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]


def measure(texts: pa.Array) -> pa.Array:
    """The size of each text's shingle set, its class and its bit sketch."""
    sizes, classes, sketch = [], [], []
    for data, offsets in slices(texts):
        shingles, before = shingle_sets(data, offsets)
        sizes.append(np.diff(before))
        classes.append(class_ids(shingles, before))
        sketch += bit_sketches(shingles, before)
    join = lambda x: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64())
    return pa.StructArray.from_arrays([join(sizes), join(classes), pa.array(sketch, pa.binary())], ["n_shingles", "class", "sketch"])


def close(percent: int) -> Callable[[pa.Array, pa.Array, pa.Array, pa.Array], pa.Array]:
    """Whether two sets, given by size and bit sketch, can be similar by ``percent``."""

    def compare(a: pa.Array, b: pa.Array, sketch_a: pa.Array, sketch_b: pa.Array) -> pa.Array:
        most = (a.to_numpy() + b.to_numpy()) * (100 - percent) // (100 + percent)
        found = []
        for limit, x, y in zip(most.tolist(), sketch_a, sketch_b):
            x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
            while len(x) > len(y):
                x = x[: len(x) // 2] ^ x[len(x) // 2 :]
            while len(y) > len(x):
                y = y[: len(y) // 2] ^ y[len(y) // 2 :]
            found.append(int(np.bitwise_count(x ^ y).sum()) <= limit)
        return pa.array(found, pa.bool_())

    return compare


def segments(shingles: np.ndarray, before: np.ndarray, counts: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(segment hash, row) of the segments that each row looks up in its ``band``; rows with a band below 0 have none."""
    sizes = np.diff(before)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    use = band[rows] >= 0
    x, rows, counts = shingles[use], rows[use], counts[use]
    if not len(x):
        return x, rows
    width = np.where(band == 0, 1 << 47, 2 * SMALL << (2 * np.maximum(band, 0))).astype(np.uint64)[rows]
    place = packed(rows, mix(x) % width)
    order = np.argsort(place)
    x, rows, counts, place = x[order], rows[order], counts[order], place[order]
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    parity, rows = np.bitwise_xor.reduceat(x, starts), rows[starts]
    parity = mix(parity ^ (band[rows].astype(np.uint64) << np.uint64(56)))
    rare = np.minimum.reduceat(counts, starts).astype(np.uint64) << np.uint64(40)
    order = np.argsort(packed(rows, rare | (parity >> np.uint64(24))))
    parity, rows = parity[order], rows[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(sizes)))[rows]
    keep = rank <= sizes[rows] // 3
    return parity[keep], rows[keep]


def count_keys(shingles: np.ndarray, parts: int) -> np.ndarray:
    """Shorter keys to count shingles by: one of ``parts`` and 24 bits, few enough to be packed and many enough to tell shingles apart."""
    return ((shingles >> np.uint64(24)) % np.uint64(parts) << np.uint64(24)) | (shingles & np.uint64(0xFFFFFF))


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted 24-bit numbers as the bytes of their gaps, lowest bytes first, so that the empty high ones compress."""
    return np.diff(keys, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def unpack_sorted(packed_keys: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(packed_keys, np.uint8).reshape(3, -1).astype(np.uint32)
    return np.cumsum(low | middle << 8 | high << 16, dtype=np.uint32)


def sketches(parts: int, count_parts: int, known: np.ndarray, known_counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals the segments of texts over ``parts``; sets that a task has met before are left out."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for data, offsets in slices(batch.column(0)):
                shingles, before = shingle_sets(data, offsets)
                classes, sizes = class_ids(shingles, before), np.diff(before)
                fresh = np.zeros(len(sizes), bool)
                for i in np.flatnonzero(sizes):
                    if (c := int(classes[i])) not in met:
                        met.add(c)
                        fresh[i] = True
                counts = np.zeros(len(shingles), np.uint8)
                if len(known):
                    looked_up = count_keys(shingles, count_parts)
                    at = np.minimum(np.searchsorted(known, looked_up), len(known) - 1)
                    counts = np.where(known[at] == looked_up, known_counts[at], 0).astype(np.uint8)
                band = np.where(fresh, np.ceil(np.log2(np.maximum(1, (sizes + 1) / SMALL)) / 2), -1).astype(np.int64)
                top = SMALL << (2 * np.maximum(band, 0))
                above = np.where((band >= 0) & (sizes * 4 >= top * 3 - 4), band + 1, -1)
                both = [segments(shingles, before, counts, b) for b in (band, above)]
                keys, rows = (np.concatenate([x[k] for x in both]) for k in (0, 1))
                part = (keys & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                keys, rows, part = (keys[order] >> np.uint64(32)).astype(np.uint32), rows[order], part[order]
                owner, size = classes[rows], (np.log(sizes[rows]) * SIZE_STEPS).astype(np.uint16)
                used, at = np.unique(part, return_index=True)
                ends = np.r_[at[1:], len(part)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used.astype(np.int64)),
                        pa.array([keys[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
                        pa.array([owner[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
                        pa.array([size[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
                    ],
                    ["part", "keys", "classes", "sizes"],
                )

    return deal


def sharing(most: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs (a, b) of classes that share a segment of one part and can be similar by size.

    Where more than ``most`` classes share a segment, ``paired`` is false and
    the rows only tie these classes together. Copies that were dealt by
    several tasks count once.
    """

    def pair(table: pa.Table) -> pa.Table:
        keys, owners, sizes = (
            np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", np.uint32), ("classes", np.int64), ("sizes", np.uint16))
        )
        order = np.lexsort((owners, keys))
        order = order[np.r_[True, (keys[order[1:]] != keys[order[:-1]]) | (owners[order[1:]] != owners[order[:-1]])]]
        same = np.r_[False, keys[order[1:]] == keys[order[:-1]], False]
        order = order[same[1:] | same[:-1]]
        keys, sizes = keys[order], sizes[order].astype(np.int32)
        classes, member = np.unique(owners[order], return_inverse=True)
        times = np.unique(keys, return_inverse=True, return_counts=True)
        times, pairs = times[2][times[1]] if len(keys) else keys, [np.zeros(0, np.int64)]
        few, few_keys, few_sizes = (x[times <= most] for x in (member, keys, sizes))
        for step in range(1, most):
            near = np.flatnonzero(few_keys[step:] == few_keys[:-step])
            if not len(near):
                break
            near = near[np.abs(few_sizes[near] - few_sizes[near + step]) <= SIZE_STEPS * np.log(4 / 3) + 1]
            x, y = few[near], few[near + step]
            pairs.append(np.unique((np.minimum(x, y) * len(classes) + np.maximum(x, y))[x != y]))
        x, y = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(classes)))
        label = local_components(len(classes), member[times > most], keys[times > most])
        tied = np.flatnonzero(label != np.arange(len(classes)))
        return pa.table({"a": classes[np.r_[x, label[tied]]], "b": classes[np.r_[y, tied]], "paired": np.r_[np.ones(len(x), bool), np.zeros(len(tied), bool)]})

    return pair


def shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's class and its shingle set as packed 64-bit numbers."""
    for batch in batches:
        for data, offsets in slices(batch.column(0)):
            shingles, before = shingle_sets(data, offsets)
            sets = pa.array([shingles[a:b].tobytes() for a, b in zip(before[:-1], before[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(class_ids(shingles, before)), sets], ["class", "shingles"])


def overlaps(shingles: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets have in common."""
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    df = np.diff(np.r_[starts, len(shingles)])
    column, wide = np.repeat(np.arange(len(starts)), df), np.repeat(df, df)
    common = np.zeros((n, n), np.float32)
    few, column_few = rows[wide <= 16], column[wide <= 16]
    for step in range(1, 16):
        pair = column_few[step:] == column_few[:-step]
        if not pair.any():
            break
        codes, times = np.unique(few[step:][pair] * n + few[:-step][pair], return_counts=True)
        common.ravel()[codes] += times
    common += common.T
    many, column = rows[wide > 16], np.unique(column[wide > 16], return_inverse=True)[1]
    for low in range(0, int(column.max()) + 1 if len(column) else 0, 1024):
        part = np.zeros((n, 1024), np.float32)
        use = slice(*np.searchsorted(column, (low, low + 1024)))
        part[many[use], column[use] - low] = 1
        common += part @ part.T
    return common


def links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links (a, b) that tie together the classes of a block which are similar by ``percent`` or more."""

    def compare(table: pa.Table) -> pa.Table:
        classes, first = np.unique(table["class"].to_numpy(), return_index=True)
        packed = table["shingles"].take(pa.array(first)).to_pylist()
        sizes = np.array([len(x) // 8 for x in packed])
        common = overlaps(np.frombuffer(b"".join(packed), np.uint64), np.repeat(np.arange(len(classes)), sizes), len(classes))
        both, pairs = percent * sizes, []
        for low in range(0, len(classes), 256):  # as integers, since float32 rounds the products of long texts
            part = common[low : low + 256].astype(np.int64) * (100 + percent) - both[low : low + 256, None]
            a, b = np.nonzero(np.triu(part >= both, low + 1))
            pairs.append((a + low, b))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        label = local_components(len(classes), np.c_[a, b].ravel(), np.repeat(np.arange(len(a)), 2))
        tied = label != np.arange(len(classes))
        return pa.table({"a": classes[label[tied]], "b": classes[tied]})

    return compare


def frequent_shingles(docs: DataFrame, parts: int, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the at most ``most`` shingles that most documents have, sorted, and in how many, as eighths of a doubling.

    Every shingle of every document is counted, in ``parts`` tasks. Shingles
    of so few documents that these are paired one by one are left out.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in slices(batch.column(0), 8 * SLICE_BYTES):
                keys = np.sort(count_keys(shingle_sets(data, offsets)[0], parts))
                used, at = np.unique(keys >> np.uint64(24), return_index=True)
                keys = (keys & np.uint64(0xFFFFFF)).astype(np.int64)
                packed_keys = [pack_sorted(keys[a:b]) for a, b in zip(at, np.r_[at[1:], len(keys)])]
                yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array(packed_keys, pa.binary())], ["part", "keys"])

    def count(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([unpack_sorted(x) for x in table["keys"].to_pylist()]))
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        times = np.diff(np.r_[starts, len(keys)])
        many = times > PAIRED
        x = (table["part"][0].as_py() << 24) + keys[starts[many]].astype(np.int64)
        return pa.table({"x": x, "n": np.minimum(255, 8 * np.log2(times[many])).astype(np.int32)})

    found = settle(docs.select("text").mapInArrow(deal, "part long, keys binary").groupBy("part").applyInArrow(count, "x long, n int"))
    least, rows = 256, 0
    for n, more in sorted(found.groupBy("n").count().collect(), reverse=True):
        if (rows := rows + more) > most:
            break
        least = n
    known = found.where(F.col("n") >= least).toArrow()
    keys = known["x"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], known["n"].to_numpy()[order].astype(np.uint8)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked when ``100 * intersection >= percent * union`` of
    their distinct five-word shingles, ``percent`` being at least 75; the
    component is the smallest document id that links reach. Texts of one to
    four words are one shingle. Null and empty texts have no shingles and stay
    alone, and so do rows without an id unless their text has a copy; rows that
    repeat an id are judged by their own text. An empty table gives no rows.
    """
    if percent < 75:
        raise ValueError("sketches hold enough segments for a similarity of 75 percent or more only")
    docs = docs.select("doc_id", "text")
    sized = docs.select("doc_id", F.arrow_udf(measure, "n_shingles long, class long, sketch binary")("text").alias("m"))
    sized = settle(sized.select("doc_id", "m.n_shingles", "m.class", "m.sketch"))
    total = sized.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("n")).first()
    count_parts = 1 + total["n"] // TASK_SHINGLES
    counts = frequent_shingles(docs, count_parts)
    parts = 1 + total["n"] * 2 // 5 // TASK_SEGMENTS
    # Shingles without a known count can be in as many documents as the least frequent known ones.
    most = min(2 * PAIRED, max(PAIRED, int(2 ** (int(counts[1].min()) / 8)))) if len(counts[1]) else PAIRED
    dealt = docs.select("text").mapInArrow(sketches(parts, count_parts, *counts), "part long, keys binary, classes binary, sizes binary")
    shared = settle(dealt.groupBy("part").applyInArrow(sharing(most), "a long, b long, paired boolean").distinct())

    classes = sized.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    classes = settle(classes)
    sides = [classes.select(F.col("class").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
    near = F.arrow_udf(close(percent), "boolean")("n_a", "n_b", "sketch_a", "sketch_b")
    likely = shared.where("paired").join(sides[0], "a").join(sides[1], "b").where(near).select("a", "b")
    clusters = connected_components(likely.union(shared.where("not paired").select("a", "b")))
    clusters = clusters.select(F.col("node").alias("class"), F.col("component").alias("cluster"))
    members = settle(classes.drop("sketch").join(clusters, "class"))
    weight = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_CLASSES)).cast("int").alias("blocks")
    )
    bins = 1 + members.agg(F.greatest(F.coalesce(F.sum("n"), F.lit(0)) / BLOCK_SHINGLES, F.count("*") / BLOCK_CLASSES)).first()[0]
    block = F.pmod(F.hash("class"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(weight, "cluster").select("class", "doc_id", "cluster", "blocks", block.alias("i"), other.alias("j"))
    placed = placed.select(
        "class",
        "doc_id",
        # Small clusters share a block; they have no links with one another.
        F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.hash("cluster"), F.lit(int(bins)))).alias("bin"),
        F.when(F.col("blocks") > 1, F.least("i", "j")).otherwise(-1).alias("i"),
        F.when(F.col("blocks") > 1, F.greatest("i", "j")).otherwise(-1).alias("j"),
    )
    wanted = lookup(settle(members.select("doc_id").distinct()))
    texts = docs.join(wanted, "doc_id").select("text").mapInArrow(shingles_of, "class long, shingles binary")
    found = texts.join(placed.drop("doc_id"), "class").groupBy("bin", "i", "j").applyInArrow(links(percent), "a long, b long")
    linked = connected_components(found).withColumnRenamed("node", "class")

    named = classes.join(linked, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("class", "component_id")
    filled = F.when(F.col("n_shingles") > 0, F.col("class"))
    return sized.withColumn("class", filled).join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the document with the smallest id, with all its columns.

    Rows that repeat an id are one document, of which the first text in code-point order stays. Rows without an id stay.
    """
    found = near_duplicates(docs, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("kept"), F.count("*").alias("times")
    )
    marked = lookup(settle(found.where("not kept or times > 1").select(F.col("doc_id").alias("id"), "kept")))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id")).join(marked, "id", "left")
    first = F.row_number().over(Window.partitionBy("id").orderBy("doc.text"))
    repeated = rows.where("kept").withColumn("place", first).where("place = 1")
    return rows.where("kept is null").select("doc.*").union(repeated.select("doc.*"))
