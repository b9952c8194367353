"""Near-duplicate texts by a forest of sorted MinHash signatures.

A text is the set of its word shingles. Each tree of the forest lists all sets
in the order of another part of their signatures, so that similar sets, which
share a longer prefix, stand close together. A set's candidates are its
neighbours there, the longest common prefix first: in a sparse region these are
all sets with the shortest useful prefix, in a crowded one the prefix that
neighbours share is as long as the crowd demands. What a crowd puts between two
similar sets is made up for: within regions that hold more sets than a set has
neighbours, all signatures are compared, in blocks of bounded size. Signatures
only propose groups; links are confirmed on the full sets, all pairs within a
group.

Equal sets are handled as one. A text with fewer words than a shingle is one
shingle of all of them. Texts without words, and nulls, are alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.bytetext import NON_SPACE, SubstringHashes, mix, shingle_hashes, text_blocks, word_bounds
from clickforge.llm.components import block_pairs, connected_components, spanning_links
from clickforge.llm.tables import likely_in, table, written

TREES, DEPTH, PREFIX = 16, 6, 3
#: Neighbours looked at on each side within a tree, and the bytes of a signature that estimate similarity.
NEIGHBOURS, SKETCH = 32, 48
#: Signatures of one block when those of a crowded region are compared.
BLOCK_SIGNATURES = 16384
#: Standard errors by which an estimate may fall short of the threshold.
SLACK = 4.5
#: Most shingles of one block when a group's full sets are compared; every set counts as SET_COST more.
BLOCK_SHINGLES, SET_COST = 1_000_000, 500

_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    starts, ends, firsts = word_bounds(data, offsets, NON_SPACE)
    hashes = SubstringHashes(data, lower=True).between(starts, ends)
    shingles = shingle_hashes(hashes, words)
    return [np.unique(shingles[a : z - words + 1]) if z - a >= words else shingle_hashes(hashes[a:z], z - a) if z > a else shingles[:0]
            for a, z in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True)]


def signatures(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``id``, ``n_shingles``, two numbers ``sum`` and ``xor`` that identify the set, and the ``signature``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                sizes = np.array([len(x) for x in sets])
                some = np.flatnonzero(sizes)
                starts = np.cumsum(sizes[some]) - sizes[some]
                total, xor, lowest = (np.zeros(len(sets), t) for t in (np.int64, np.int64, "V192"))
                if len(some):
                    members = np.concatenate(sets)
                    total[some] = np.add.reduceat(mix(members), starts).view(np.int64)
                    xor[some] = np.bitwise_xor.reduceat(members, starts).view(np.int64)
                    short = (members >> np.uint64(32)).astype(np.uint32)
                    found = np.stack([np.minimum.reduceat(short * f, starts) for f in _FACTORS], axis=1)
                    found = ((found * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")
                    lowest[some] = np.ascontiguousarray(found).view("V192")[:, 0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), *map(pa.array, (sizes, total, xor)), pa.array(lowest.tobytes()[i : i + 192] for i in range(0, 192 * len(sets), 192))],
                    names=["id", "n_shingles", "sum", "xor", "signature"])

    source = docs.select(F.col(key).alias("id"), text)
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n_shingles long, sum long, xor long, signature binary")


def least_alike(share: float) -> int:
    """How many hashes of two sketches agree, at the least, when the sets have ``share`` of their union in common."""
    return int(SKETCH * share - SLACK * np.sqrt(SKETCH * share * (1 - share)))


def forest_neighbours(sets: DataFrame, share: float) -> DataFrame:
    """Links ``a``, ``b`` that connect neighbours whose signatures are similar enough."""
    least, width = least_alike(share), 2 * DEPTH
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    # Every second byte: one of each of the first SKETCH hashes.
    rows = sets.select("id", "signature", tree).select(
        "id", "tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("branch"), F.expr(f"substring(signature, 1, {2 * SKETCH})").alias("sketch"))
    region = F.substring("branch", 1, 2 * PREFIX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, regions, sketches = np.zeros(0, np.int64), np.zeros((0, 2 * PREFIX + 4), np.uint8), np.zeros((0, SKETCH), np.uint16)
        for batch in batches:
            fixed = lambda column, n: np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, n)
            trees = np.ascontiguousarray(batch.column(1).to_numpy().astype(np.int32)).view(np.uint8).reshape(-1, 4)
            old = len(ids)
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            regions = np.concatenate([regions, np.hstack([trees, fixed(batch.column(2), width)[:, : 2 * PREFIX]])])
            sketches = np.concatenate([sketches, fixed(batch.column(3), 2 * SKETCH).view(np.uint16)])
            left, right, near = [], [], np.arange(max(old, 1), len(ids))
            for back in range(1, NEIGHBOURS + 1):
                near = near[near >= back]
                near = near[(regions[near] == regions[near - back]).all(1)]
                if not len(near):
                    break
                alike = near[(sketches[near] == sketches[near - back]).sum(1) >= least]
                left.append(alike - back)
                right.append(alike)
            if left:
                left, right = np.concatenate(left), np.concatenate(right)
                kept = spanning_links(left, right, len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[left[kept]]), pa.array(ids[right[kept]])], names=["a", "b"])
            ids, regions, sketches = ids[-NEIGHBOURS:], regions[-NEIGHBOURS:], sketches[-NEIGHBOURS:]

    ordered = rows.repartition("tree", region).sortWithinPartitions("tree", "branch", "id")
    return ordered.mapInArrow(run, "a long, b long")


def crowded_regions(sets: DataFrame, share: float) -> DataFrame:
    """Links ``a``, ``b`` that connect similar signatures in regions too crowded for neighbours to cover."""
    least = least_alike(share)
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    region = F.struct("tree", F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * PREFIX})").alias("prefix")).alias("region")
    rows = sets.select("id", "signature", tree).select("id", region, F.expr(f"substring(signature, 1, {2 * SKETCH})").alias("sketch"))
    crowds = rows.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > NEIGHBOURS + 1)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids = rows["id"].to_numpy()
        root = first_alike(np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, SKETCH), least)
        other = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[root[other]], "b": ids[other]})

    crowds = written(crowds.select("region"))
    pairs = block_pairs(likely_in(rows, crowds, "region").join(crowds, "region").withColumn("one", F.lit(1)), "region", "id", "one", BLOCK_SIGNATURES)
    return pairs.groupBy("region", "low", "high").applyInPandas(compare, "a long, b long")


def first_alike(sketches: np.ndarray, least: int) -> np.ndarray:
    """For each sketch, the first one it is connected to by pairs that agree in ``least`` hashes or more.

    A sketch that has been reached is never compared as a target again, so a
    crowd of near-copies costs little more than one pass over it.
    """
    columns = np.ascontiguousarray(sketches.T)
    root, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left):
        first, wave, left = left[0], left[:1], left[1:]
        while len(wave) and len(left):
            part, wave = wave[:64], wave[64:]
            common = np.zeros((len(part), len(left)), np.uint8)
            for column in columns:
                common += column[part][:, None] == column[left]
            reached = (common >= least).any(0)
            root[left[reached]] = first
            wave, left = np.concatenate([wave, left[reached]]), left[~reached]
    return root


def similar_sets(sets: list[np.ndarray], percent: int, blocks: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first set it is connected to by links of at least ``percent`` similarity.

    With ``blocks``, only sets of different blocks are compared.
    """
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owners, columns = owners[shared[columns]], (np.cumsum(shared) - 1)[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for low in range(0, int(shared.sum()), width):
        a, z = np.searchsorted(columns, [low, low + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owners[a:z], columns[a:z] - low] = 1
        common += part @ part.T
    linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)
    if blocks is not None:
        linked &= blocks[:, None] != blocks
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            root[i], wave = i, np.array([i])
            while len(wave):
                wave = np.flatnonzero(linked[wave].any(0) & (root < 0))
                root[wave] = i
    return root


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """Links ``a``, ``b`` that connect the texts of each group whose full sets are similar enough."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                sets = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(first, len(sets)) for i in (0, 1)), pa.array([len(x) + SET_COST for x in sets], pa.int64()),
                                                  pa.array([x.tobytes() for x in sets], pa.binary())], names=["id", "component", "cost", "shingles"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids = rows["id"].to_numpy()
        apart = rows["block"].to_numpy() if rows["low"].iloc[0] != rows["high"].iloc[0] else None
        root = similar_sets([np.frombuffer(x, np.uint64) for x in rows["shingles"]], percent, apart)
        other = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[root[other]], "b": ids[other]})

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    members = likely_in(texts, groups, "id").join(groups, "id").select("id", "component", "text")
    sets = written(members.mapInArrow(sets_of, "id long, component long, cost long, shingles binary"))
    pairs = block_pairs(sets, "component", "id", "cost", BLOCK_SHINGLES)
    return pairs.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Texts are linked when their sets of ``words``-word shingles have ``percent``
    or more of their union in common. ``key`` must be a long.
    """
    rows = written(signatures(docs, words, key, text))
    some = rows.where("n_shingles > 0")
    sets = written(some.groupBy("n_shingles", "sum", "xor").agg(F.min("id").alias("id"), F.first("signature").alias("signature")))
    # Written, so that their size is known before they are joined: few groups need no shuffle of all texts.
    groups = written(connected_components(forest_neighbours(sets, percent / 100).union(crowded_regions(sets, percent / 100))))
    links = connected_components(confirmed_links(docs, groups, words, percent, key, text))
    # Read back from files, so that a set held by very many texts is a partition that can be split.
    found = written(sets.drop("signature").join(links, "id", "left").select("n_shingles", "sum", "xor", F.coalesce("component", "id").alias("component_id")))
    return (rows.drop("signature").join(found, ["n_shingles", "sum", "xor"], "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles, and the one of each to keep."""
    found = near_duplicate_groups(table(spark, tables_dir, "documents", "doc_id", "text"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
