"""Shards of nearly equal size that keep equal texts together.

Equal texts form a group that must not be split. Groups are put in a fixed
order, by hash, and the ordered row of sizes is cut into contiguous shards. A
binary search finds the smallest capacity with which a greedy pass needs no
more shards than asked for; the cuts are then placed as evenly as that capacity
allows. A group larger than a fair share gets a shard to itself.

The order is cut at one of 2 ** UNIT_BITS hash ranges, so the search sees a
table of bounded size however many texts there are. Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.tables import table, written

SHARDS = 40
UNIT_BITS = 14
#: Rows of one hash range are numbered in this many parts, so that a large group isn't one task's work.
PARTS = 32
ROW_OVERHEAD = 16


def _fits(ends: np.ndarray, start: int, capacity: float, shards: int) -> bool:
    """Whether ``shards`` greedy shards reach the end from the bytes at ``start`` on."""
    for _ in range(shards):
        if start >= ends[-1]:
            return True
        start = ends[np.searchsorted(ends, start + capacity, side="right") - 1]
    return start >= ends[-1]


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least size of the largest shard when ``sizes`` are cut, in order, into ``shards``."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, 0, middle, shards) else (middle + 1, high)
    return low


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size; sizes over a fair share of the rest stand alone in the last shards."""
    sizes = np.asarray(sizes, dtype=np.int64)
    out = np.zeros(len(sizes), dtype=np.int32)
    rest = np.ones(len(sizes), dtype=bool)
    for i in np.argsort(-sizes, kind="stable"):
        if shards == 1 or sizes[i] * shards < sizes[rest].sum() or sizes[i] == 0:
            break
        shards -= 1
        out[i], rest[i] = shards, False
    ends = np.concatenate([[0], np.cumsum(sizes[rest])])
    capacity, cut, shard = smallest_capacity(sizes[rest], shards), 0, np.zeros(rest.sum(), dtype=np.int32)
    for k in range(shards - 1):
        fair = ends[cut] + (ends[-1] - ends[cut]) / (shards - k)
        last = int(np.searchsorted(ends, ends[cut] + capacity, side="right")) - 1
        near = int(np.searchsorted(ends, fair))
        choices = sorted({min(max(x, cut), last) for x in (near - 1, near)}, key=lambda x: abs(ends[x] - fair))
        cut = next((x for x in choices if _fits(ends, ends[x], capacity, shards - k - 1)), last)
        shard[cut:] = k + 1
    out[rest] = shard
    return out


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, ``size``, ``text_crc32``, ``shard`` and its gapless ``slot`` there."""
    filled = F.coalesce(F.col(text), F.lit(""))
    rows = written(docs.select(
        key, (F.octet_length(filled) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(filled.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(filled), 64 - UNIT_BITS).cast("int").alias("unit"), F.pmod(F.xxhash64(F.col(key)), F.lit(PARTS)).cast("int").alias("part")))
    units = rows.groupBy("unit").agg(F.sum("size").alias("bytes")).toPandas().sort_values("unit")
    chosen = pd.DataFrame({"unit": units["unit"].astype("int32"), "shard": contiguous_shards(units["bytes"].to_numpy(dtype=np.int64), shards)})
    # At most 2 ** UNIT_BITS rows.
    plan = F.broadcast(docs.sparkSession.createDataFrame(chosen, "unit int, shard int"))
    before = Window.partitionBy("shard").orderBy("unit", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("unit", "part").agg(F.count(F.lit(1)).alias("rows")).join(plan, "unit")
               .select("unit", "part", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("unit", "part").orderBy(key))
    return rows.withColumn("_place", place).join(offsets, ["unit", "part"]).select(key, "size", "text_crc32", "shard", (F.col("offset") + F.col("_place") - 1).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of documents with sizes as equal as whole groups of equal texts allow."""
    return shard_by_bytes(table(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
