"""Word-level encoding of note texts for sequence models.

Texts are split into words with one regular expression inside the JVM,
exploded to one row per (admission, position, word) and joined to the
word-vector vocabulary.  The vocabulary is broadcast only when its row count
is within a checked bound; otherwise it is a shuffle join on the word, which
adaptive execution splits when a common word makes one partition hot.
Sequences are rebuilt per admission, so one group never holds more than one
admission's window of notes.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.bounded import broadcast_if_bounded
from cohortspark.operators.ordering import running_totals

# Maximal runs of Unicode letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
UNKNOWN_ID = 0
PAD_ID = 0
DEFAULT_LENGTH = 512
DEFAULT_BATCH = 384
LENGTH_BINS = 50
VOCABULARY_BROADCAST_MAX_ROWS = 2_000_000


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text))


def _positioned_ids(texts: DataFrame, text_col: str, vocabulary: DataFrame,
                    key: str) -> DataFrame:
    """(key, pos, word id) per word; rows with no words keep one NULL position."""
    exploded = texts.select(key, F.posexplode_outer(words(F.col(text_col))).alias("pos", "token"))
    vocab = broadcast_if_bounded(vocabulary.select("token", "token_id"), VOCABULARY_BROADCAST_MAX_ROWS)
    joined = exploded.join(vocab, "token", "left")
    return joined.withColumn(
        "token_id",
        F.when(F.col("token").isNull(), F.lit(None).cast("int")).otherwise(F.coalesce("token_id", F.lit(UNKNOWN_ID))),
    )


def fit_length(ids: Column, n: Column, length: int | None, padding: str = "right") -> Column:
    """Cut or pad an id array to ``length``; right keeps the first ids, left the last."""
    if length is None:
        return ids
    if padding == "right":
        kept = F.slice(ids, 1, length)
        return F.concat(kept, F.array_repeat(F.lit(PAD_ID), F.greatest(F.lit(length) - F.size(kept), F.lit(0))))
    if padding == "left":
        start = F.greatest(n - F.lit(length) + 1, F.lit(1))
        kept = F.when(n > 0, F.slice(ids, start, length)).otherwise(F.array().cast("array<int>"))
        return F.concat(F.array_repeat(F.lit(PAD_ID), F.greatest(F.lit(length) - F.size(kept), F.lit(0))), kept)
    raise ValueError("padding must be 'right' or 'left'")


def encode_words(texts: DataFrame, vocabulary: DataFrame, text_col: str = "all_notes",
                 length: int | None = DEFAULT_LENGTH, padding: str = "right",
                 key: str = "hadm_id") -> DataFrame:
    """(key, token_ids, n_words) for every row with a non-NULL text."""
    rows = texts.where(F.col(text_col).isNotNull())
    ids = _positioned_ids(rows, text_col, vocabulary, key)
    seq = ids.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "token_id")))).alias("_s"),
    )
    token_ids = F.transform("_s", lambda s: s["token_id"]).cast("array<int>")
    n = F.size("_s")
    return seq.select(key, fit_length(token_ids, n, length, padding).alias("token_ids"),
                      n.cast("int").alias("n_words"))


def mean_embedding(texts: DataFrame, vocabulary: DataFrame, text_col: str = "all_notes", key: str = "hadm_id") -> DataFrame:
    """(key, embedding): element-wise mean of the word vectors of every word of the text.

    Unknown words, and components that a shorter vector lacks, count as zero;
    the longest vector sets the width.  Words are counted per row before they
    meet their vectors, and the sums run as one column for each component.
    """
    dim = vocabulary.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = texts.where(F.col(text_col).isNotNull()).select(key, words(F.col(text_col)).alias("words"))
    counts = rows.select(key, F.explode("words").alias("token")).groupBy(key, "token").count()
    known = vocabulary.where(F.col("token_id") != UNKNOWN_ID).select("token", "vector")
    comps = [F.coalesce(F.get("vector", F.lit(i)).cast("double"), F.lit(0.0)) * F.col("count") for i in range(dim)]
    sums = counts.join(known, "token").groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_v{i}") for i, c in enumerate(comps)])
    mean = [F.coalesce(F.try_divide(F.col(f"_v{i}"), F.size("words")), F.lit(0.0)) for i in range(dim)]
    return rows.join(sums, key, "left").select(key, F.array(*mean).cast("array<double>").alias("embedding"))


def _length_bin(n: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Left-closed equal-width bin of n over [lo, hi] with edges lo + b * (hi - lo) / bins."""
    width = (hi - lo) / F.lit(float(bins))

    def edge(b: Column) -> Column:
        return F.when(b >= bins, hi).otherwise(lo + b.cast("double") * width)

    b = F.floor((n - lo) / width).cast("int")
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    b = F.when(n < edge(b), b - 1).otherwise(b)
    b = F.when((b < bins - 1) & (n >= edge(b + 1)), b + 1).otherwise(b)
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))


def length_profile(texts: DataFrame, columns: Sequence[str] = ("first_notes", "all_notes"),
                   bins: int = LENGTH_BINS) -> DataFrame:
    """Histogram of word counts per text column: (column_name, bin, bin_lo, bin_hi, notes)."""
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = texts.select(F.expr(f"stack({len(columns)}, {stack}) AS (column_name, text)")) \
        .where(F.col("text").isNotNull()).select("column_name", word_count(F.col("text")).cast("double").alias("n"))
    ranges = long.groupBy("column_name").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = long.join(F.broadcast(ranges), "column_name").withColumn(
        "bin", _length_bin(F.col("n"), F.col("lo"), F.col("hi"), bins))
    counts = binned.groupBy("column_name", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("notes"))
    return counts.select(
        "column_name", "bin",
        (F.col("lo") + F.col("bin").cast("double") * width).alias("bin_lo"),
        F.when((F.col("bin") == bins - 1) | (F.col("hi") == F.col("lo")), F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1).cast("double") * width).alias("bin_hi"),
        "notes",
    )


def pad_batches(encoded: DataFrame, batch_size: int = DEFAULT_BATCH, key: str = "hadm_id") -> DataFrame:
    """(key, batch, token_ids, mask): ids right-padded to the longest sequence of their batch.

    Batches are consecutive groups of ``batch_size`` rows in key order; the
    position of each row comes from bucketed running counts, never from a
    single-task window, and the per-batch maxima table (rows / batch_size
    entries) is joined back.
    """
    ranked = running_totals(encoded.select(key, "token_ids").withColumn("_one", F.lit(1)), key, ["_one"],
                            descending=False)
    batched = ranked.withColumn("batch", F.floor((F.col("cum__one") - 1) / F.lit(batch_size)).cast("bigint"))
    longest = batched.groupBy("batch").agg(F.max(F.size("token_ids")).alias("_len"))
    out = batched.join(longest, "batch")
    pad = F.col("_len") - F.size("token_ids")
    return out.select(
        key, "batch",
        F.concat("token_ids", F.array_repeat(F.lit(PAD_ID), pad)).alias("token_ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("token_ids")), F.array_repeat(F.lit(0), pad)).alias("mask"),
    )


def word_dropout(encoded: DataFrame, rate: float, seed: int = 0, key: str = "hadm_id") -> DataFrame:
    """Replace each id by 0 with probability ``rate``, decided by a hash of (seed, key, position)."""
    if not 0.0 <= rate < 1.0:
        raise ValueError("rate must lie in [0, 1)")
    if rate == 0.0:
        return encoded.select(key, "token_ids")
    k = F.col(key)

    def draw(x: Column, i: Column) -> Column:
        u = F.pmod(F.xxhash64(F.lit(seed), k, i), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
        return F.when(u < F.lit(rate), F.lit(PAD_ID)).otherwise(x)

    return encoded.select(key, F.transform("token_ids", draw).alias("token_ids"))
