"""Connected components of a table of links, and groups split into pairs of blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has columns ``a`` and ``b`` of one type, in any order, with repeats
    and links from an id to itself allowed. Returns ``id`` and ``component``.

    Every round hangs each id's larger neighbours, and then each id itself, below
    the smallest id around it. That keeps the components and ends when each is a
    star around its smallest id. Only minima per id are gathered, so an id with
    very many links is no burden; rounds grow with the logarithm of a component.
    """
    stars = written(_smallest_first(links).distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b").where("a <> b").distinct()
        # Each id now has only smaller neighbours on the left: hang them and the id below the smallest.
        small = large.groupBy("b").agg(F.min("a").alias("low"))
        hung = large.join(small, "b")
        stars = written(hung.select(F.col("low").alias("a"), F.col("a").alias("b")).union(hung.select(F.col("low").alias("a"), "b"))
                        .where("a <> b").distinct())
        # Finished when nothing changed: the same number of links and the same sum of their hashes.
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
    members = stars.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return members.union(stars.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())


def _smallest_first(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def block_pairs(rows: DataFrame, group: str, member: str, weight: str, most: int) -> DataFrame:
    """Repeat rows so that each pair of a group's rows meets in one bounded block pair.

    Groups whose ``weight`` sums to more than ``most`` are dealt into blocks by a
    hash of ``member``; the pair of blocks ``low`` and ``high`` holds both blocks'
    rows. Adds ``low``, ``high`` and ``block``.
    """
    blocks = rows.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("_blocks"))
    blocks = blocks.withColumn("_blocks", F.greatest("_blocks", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    return (rows.join(blocks, group).withColumn("block", F.pmod(F.xxhash64(F.col(member), F.lit(5)), F.col("_blocks")).cast("int"))
            .select("*", other).withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The positions of links that connect everything the given ones connect, without a cycle."""
    parent, kept = list(range(size)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for at, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True)):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(at)
    return np.array(kept, dtype=np.int64)
