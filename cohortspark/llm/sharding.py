"""Balanced label propagation: shards of equal row counts that keep linked documents together."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import lookup, settle
from cohortspark.operators.ordering import hash_rank

LINK = ["text_hash", "text_crc32", "size"]
PLAN = "members long, low long, high long, first long, last long, shard int"
#: Groups of more than this part of a shard find their place before all others.
LARGE = 20
#: Parts that the groups which ask for a shard are dealt into; a shard takes them while they fit.
PARTS = 256


def of_shard(values: list[int], shard: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), shard)


def shard_at(place: Column, room: list[int]) -> Column:
    """The shard that holds a place, if places are counted through the ``room`` of all shards."""
    return sum((F.when(place >= n, 1).otherwise(0) for n in list(accumulate(room))[:-1]), F.lit(0)).cast("int")


def propagate(groups: DataFrame, room: list[int]) -> tuple[DataFrame, DataFrame]:
    """Moves linked documents to the shards where most of their neighbours are; takes what they fill from ``room``.

    Documents of a group are all linked with each other, so each row of
    ``groups`` stands for one group: its ``members`` and its ``votes``, the
    shards where they start, the most frequent first. In each round a group
    asks for the first of these shards that has room for it, or else for any,
    more often for an emptier one. Rows that wait elsewhere don't take up room,
    so shards can exchange them. Rounds end when shards accept all groups or none.
    Returns the groups that found a ``shard``, and all others.
    """
    placed = groups.select(*LINK, "members", F.lit(0).alias("shard")).limit(0)
    for turn in count():
        near = F.filter("votes", lambda vote: of_shard(room, vote["shard"]) >= F.col("members"))
        place = F.pmod(F.xxhash64(F.lit(turn), *LINK), F.lit(max(1, sum(room))))
        wish = F.coalesce(F.get(near, F.lit(0))["shard"], shard_at(place, room))
        fits = of_shard(room, wish) >= F.col("members")
        part = F.when(fits, F.pmod(F.xxhash64(*LINK, F.lit(turn)), F.lit(PARTS))).otherwise(PARTS)
        asking = settle(groups.select(*LINK, "members", "votes", wish.alias("shard"), part.alias("part")))
        taken = [0] * len(room)
        full = [PARTS] * len(room)
        asked = asking.groupBy("shard", "part").agg(F.sum("members")).collect()  # PARTS rows a shard at most
        for shard, part, members in sorted(asked):
            if part < full[shard]:
                if taken[shard] + members <= room[shard]:
                    taken[shard] += members
                else:
                    full[shard] = part
        accepted = F.col("part") < of_shard(full, F.col("shard"))
        placed = placed.union(asking.where(accepted).select(*LINK, "members", "shard"))
        groups = asking.where(~accepted).drop("shard", "part")
        room[:] = [r - t for r, t in zip(room, taken)]
        if sum(taken) in (0, sum(r[2] for r in asked)):
            return placed, groups


def pack(found: Iterable[tuple[int, int]], room: list[int]) -> list[tuple[int, ...]]:
    """Packs groups into shards, given (members, number of groups) for each size; takes what they fill from ``room``.

    Each row of the plan puts the members ``first`` to ``last`` of the groups
    ``low`` to ``high`` of one size into a shard (ends are exclusive). Large
    groups go first, and those of one size are spread over all shards with
    room for them. A group is cut only when no shard can hold it whole. It then
    fills up the emptiest shards, so fewer groups are cut than there are shards.
    """
    plan = []
    for members, groups in sorted(found, reverse=True):
        low = 0
        while low < groups:
            emptiest = sorted(range(len(room)), key=lambda s: -room[s])
            fitting = [s for s in emptiest if room[s] >= members]
            share = -(-(groups - low) // max(1, len(fitting)))
            for s in fitting:
                high = low + min(share, room[s] // members, groups - low)
                if high > low:
                    plan.append((members, low, high, 0, members, s))
                    room[s] -= (high - low) * members
                    low = high
            if not fitting:
                first = 0
                for s in emptiest:
                    last = first + min(room[s], members - first)
                    if last > first:
                        plan.append((members, low, low + 1, first, last, s))
                        room[s] -= last - first
                        first = last
                low += 1
    return plan


def sizes(groups: DataFrame) -> list[tuple[int, int]]:
    """How many groups have each number of members. Different numbers add up to the row count at most, so there are few."""
    return [tuple(r) for r in groups.groupBy("members").count().collect()]


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """A shard and a slot in it for each row of ``docs`` (doc_id, text).

    Row counts of shards are at most one apart, and slots are gapless from 0.
    Documents of equal text are linked and share a shard. Large groups of them
    are placed first, all others move towards their neighbours, and those that
    no shard accepted are placed last. A group is cut only where no shard has
    room for all of it. Documents without links fill the shards up. Null texts
    count as empty. Rows that repeat an id are placed each for itself. An empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = settle(rows)
    total = rows.count()
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(shards)).cast("int")
    votes = rows.groupBy(*LINK, start.alias("shard")).agg(F.count("*").alias("n"))
    vote = F.struct((-F.col("n")).alias("n"), F.xxhash64("shard", *LINK).alias("tie"), "shard")
    groups = votes.groupBy(*LINK).agg(F.sum("n").alias("members"), F.array_sort(F.collect_list(vote)).alias("votes"))
    groups = settle(groups.where("members > 1"))

    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    room = list(quotas)
    large = F.col("members") * LARGE > quotas[0]
    plan = pack(sizes(groups.where(large)), room)
    moved, left = propagate(groups.where(~large), room)
    plan += pack(sizes(left), room)
    plan = docs.sparkSession.createDataFrame(plan, PLAN)
    packed = groups.where(large).select(*LINK, "members").union(left.select(*LINK, "members"))
    packed = hash_rank(packed, LINK, "group", ["members"], "turn", total)
    homes = packed.join(F.broadcast(plan), "members").where("turn >= low and turn < high")
    homes = settle(homes.select(*LINK, "first", "last", "shard", (F.col("last") - F.col("first") < F.col("members")).alias("cut")))

    key = ["doc_id", "size", "text_crc32"]
    whole = settle(homes.where("not cut").select(*LINK, "shard").union(moved.select(*LINK, "shard")))
    whole = rows.join(lookup(whole), LINK).select(*key, "shard")
    pieces = F.broadcast(homes.where("cut"))
    cut = hash_rank(rows.join(F.broadcast(pieces.select(*LINK).distinct()), LINK), key, "member", LINK, "member", total)
    cut = cut.join(pieces, LINK).where("member >= first and member < last").select(*key, "shard")
    held = hash_rank(settle(whole.union(cut)), key, "slot", ["shard"], "slot", total).select(*key, "shard", "slot")

    taken = [q - r for q, r in zip(quotas, room)]
    single = settle(rows.join(lookup(groups.select(*LINK)), LINK, "left_anti").select(*key))
    ranked = hash_rank(single, key, "free", rank_col="place", rows=total)
    ranked = ranked.withColumn("shard", shard_at(F.col("place"), room))
    before = of_shard(list(accumulate(room, initial=0)), F.col("shard"))
    slot = F.col("place") - before + of_shard(taken, F.col("shard"))
    return held.union(ranked.select(*key, "shard", slot.alias("slot"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
