"""Mixing of sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.tables import lookup, settle

WORD = r"[^\x20\x09-\x0D]+"
#: Documents above this share of their source are few, and are thinned in order of size.
LARGE = 0.001


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``most_copies`` times the size of
    its source; the others share what is left by weight. All targets are then
    min(limit, level * weight) for one level: walking through the sources from
    the lowest limit per weight, the level that would serve the rest evenly
    rises until the first source that stays below its limit, and falls after.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    limit = F.col("source_size") * float(most_copies)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return sources.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.max("level").over(every) * F.col("weight")).alias("target")
    )


def copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """Each row of ``docs`` (doc_id, source, text) as struct ``doc`` with size, source_size, target and ``copies``.

    A source's rate is its target over its size. A document is taken
    floor(rate) times, and once more with a probability equal to the fraction,
    drawn from a hash of seed, id and text, so reruns agree. The few documents
    above a thousandth of their source keep that probability but are drawn
    together: in order of size, every (1 / fraction)-th is taken from a random
    start, so that a single very long text can't put its source off target.
    Null and empty texts have size 0; a source of size 0 is not taken.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("name"), word_count(F.col("text")).alias("size"))
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    targets = lookup(settle(source_targets(sizes, weights, most_copies)))
    rows = rows.join(targets, F.col("name").eqNullSafe(F.col("source"))).drop("source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(rate).cast("int")).withColumn("part", rate - F.floor(rate))

    def chance(*keys: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 40)) / float(1 << 40)

    large = F.col("size") > LARGE * F.col("source_size")
    few = rows.where(large)
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("size"), F.xxhash64("doc.doc_id", "doc.text")))
    start = chance(F.col("name"))
    few = few.withColumn("place", place).withColumn(
        "more", F.floor(F.col("place") * F.col("part") + start) - F.floor((F.col("place") - 1) * F.col("part") + start)
    )
    many = rows.where(~large).withColumn("more", (chance(F.col("doc.doc_id"), F.col("doc.text")) < F.col("part")).cast("long"))
    return few.drop("place").union(many).select(
        "doc", "size", "source_size", "target", (F.col("whole") + F.col("more")).cast("int").alias("copies")
    )


def mixture_report(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: its size, its source's size and target, and the words that the mix takes from it."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return copies(docs.select("doc_id", "source", "text")).select("doc.doc_id", "size", "source_size", "target", taken)


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as it is taken."""
    taken = copies(docs).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*")
