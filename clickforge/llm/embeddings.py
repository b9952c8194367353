"""Near-duplicate vectors through an index of pivot permutations.

Pivots are a sample of the vectors. Each vector is described by its nearest
pivots in order, and stands in the inverted list of each of them. Two vectors
that share enough pivots are compared, once, in the list of the first pivot they
share. Their cosine in double precision decides.

Null, empty and zero vectors, and those with null or non-finite components, link
with nothing, nor do vectors of different lengths. Equal vectors are handled as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.components import block_pairs, connected_components
from clickforge.llm.tables import table, written

NEAREST, SHARED = 12, 2
#: Pivots grow with the square root of the vectors, up to a number that every task can hold.
PIVOTS_PER_ROOT, MOST_PIVOTS = 2, 16_384
BLOCK_VECTORS = 1500


def _matrix(vectors: list) -> np.ndarray:
    """Unit vectors as rows, shorter ones filled with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, x in zip(out, vectors, strict=True):
        row[: len(x)] = x
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def pivot_lists(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector once for each of its NEAREST pivots, with all of them in order of distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows = _matrix(part.column(2).to_pylist())
                width = min(rows.shape[1], pivots.shape[1])
                near = rows[:, :width] @ pivots[:, :width].T
                order = np.argsort(-near, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                again = np.repeat(np.arange(len(rows)), order.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(order.ravel()), *(part.column(i).take(pa.array(again)) for i in range(3)),
                                                  pa.array(list(order)).take(pa.array(again))], names=["pivot", "id", "copies", "vector", "pivots"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "copies", "vector").mapInArrow(run, f"pivot int, id long, copies long, vector {kind}, pivots array<int>")


def _compare(cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links within one list: how many each vector has, and a smaller vector it is connected to."""
        rows = rows.sort_values("id")
        ids, copies, own = rows["id"].to_numpy(), rows["copies"].to_numpy(), int(rows["pivot"].iloc[0])
        names, columns = np.unique(np.stack(rows["pivots"]), return_inverse=True)
        columns = columns.reshape(len(rows), -1)
        holds = np.zeros((len(rows), len(names)), np.float32)
        holds[np.arange(len(rows))[:, None], columns] = 1
        earlier = holds[:, names < own]
        lengths = rows["vector"].map(len).to_numpy()
        vectors = _matrix(rows["vector"].tolist())
        few = min(SHARED, columns.shape[1])
        linked = (holds @ holds.T >= few) & (earlier @ earlier.T == 0) & (vectors @ vectors.T >= cosine) & (lengths[:, None] == lengths)
        np.fill_diagonal(linked, False)
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block
        some = linked.any(1)
        # A vector's first neighbour, and its smallest neighbour's other neighbours, keep the group connected.
        root = np.full(len(ids), -1)
        for i in np.flatnonzero(some):
            if root[i] < 0:
                root[i], wave = i, np.array([i])
                while len(wave):
                    wave = np.flatnonzero(linked[wave].any(0) & (root < 0))
                    root[wave] = i
        return pd.DataFrame({"id": ids[some], "links": (linked @ copies)[some], "other": ids[root[some]]})

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``key``, ``n_links`` and ``component_id``, the smallest id reachable. ``key`` must be a long."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    infinite = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("vector", infinite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    distinct = written(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    pivots = min(MOST_PIVOTS, max(NEAREST, int(PIVOTS_PER_ROOT * distinct.count() ** 0.5)))
    chosen = [r[0] for r in distinct.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(pivots).select("vector").collect()]
    lists = written(pivot_lists(distinct, _matrix(chosen))) if chosen else spark.createDataFrame([], "pivot int, id long, copies long, vector array<float>, pivots array<int>")
    pairs = block_pairs(lists.withColumn("_one", F.lit(1)), "pivot", "id", "_one", BLOCK_VECTORS).drop("_one")
    found = written(pairs.groupBy("pivot", "low", "high").applyInPandas(_compare(cosine), "id long, links long, other long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = written(distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
                      .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (good.join(classes, "vector").select("id", "n_links", "component_id")
            .union(rows.where(~usable).select("id", F.lit(0).cast("long"), "id")).withColumnRenamed("id", key))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each embedding has, and the one of each group to keep."""
    found = similar_vectors(table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
