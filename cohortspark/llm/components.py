"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each step links all larger neighbours of a node, then all smaller ones,
    to the smallest, until only stars are left: a number of steps that grows
    with the logarithm of the longest path. Neighbour lists are never
    gathered, only their minimum, so a node may have any number of links.
    Self-links name single nodes. No edges give no rows.
    """
    edges = settle(edges.select("a", "b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links, before = edges.where("a <> b"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        links = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = settle(links.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def local_components(n: int, members: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 the smallest node that they reach; ``members[i]`` belongs to group ``groups[i]`` (sorted)."""
    label = np.arange(n)
    if not len(members):
        return label
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    while True:
        least = np.repeat(np.minimum.reduceat(label[members], starts), sizes)
        new = label.copy()
        np.minimum.at(new, label[members], least)
        np.minimum.at(new, members, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new
