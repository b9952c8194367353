"""Finds benchmark passages in documents with a prefix-filtered set join.

An item is cut into windows of consecutive words. A document that holds a
window holds all of its shingles, so it is enough to look for one: the shingle
that is rarest in the corpus. Documents hand over only the places of such
shingles, with the words around them; the join then bounds the window's place
within the document and compares the words themselves.

Words are runs of ASCII digits, ASCII letters (case ignored) and non-ASCII
characters. Null and empty texts have no words; an item without words matches
nothing; repeated items are reported each by its id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.bytetext import ALNUM, SubstringHashes, shingle_hashes, text_blocks, word_bounds
from clickforge.llm.tables import table, written

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of the fixed-size filter that keeps unrelated shingles out of the join; it only saves work.
FILTER_BITS = 22


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data).astype(np.uint8)


def item_windows(items: DataFrame, words: int = WINDOW_WORDS, key: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item: ``item``, its ``window`` text, ``n_words`` and its ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1), block_rows=64):
                starts, ends, firsts = word_bounds(data, offsets, ALNUM)
                hashes = SubstringHashes(data, lower=True).between(starts, ends)
                raw, rows = _lowered(data).tobytes(), []
                for i, (a, z) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
                    n = min(words, z - a)
                    size = min(SHINGLE_WORDS, n)
                    for w in range(a, z - n + 1) if n else ():
                        rows.append((batch.column(0)[first + i].as_py(), b" ".join(raw[starts[x] : ends[x]] for x in range(w, w + n)).decode(),
                                     n, shingle_hashes(hashes[w : w + n], size).view(np.int64).tolist()))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("item", pa.string()), ("window", pa.string()), ("n_words", pa.int32()), ("shingles", pa.list_(pa.int64()))])
    return items.select(F.col(key).cast("string"), text).mapInArrow(run, "item string, window string, n_words int, shingles array<long>")


class ShingleFilter:
    """A bitmap of shingles of one to three words; a few others pass as well."""

    def __init__(self, shingles: DataFrame):
        """``shingles``: columns ``shingle`` and ``size``. At most 2 ** FILTER_BITS slots reach the driver."""
        slots = shingles.select("size", F.shiftrightunsigned("shingle", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()
        self.maps = {}
        for size, part in slots.groupby("size"):
            bits = np.zeros(1 << FILTER_BITS, dtype=bool)
            bits[part["slot"].to_numpy()] = True
            self.maps[int(size)] = np.packbits(bits)

    def found(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shingle size: the first words of shingles that pass, and their hashes."""
        for size, bits in self.maps.items():
            hashes = shingle_hashes(words, size)
            slots = hashes >> np.uint64(64 - FILTER_BITS)
            at = np.flatnonzero(bits[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8)) & 1)
            yield size, at, hashes[at]


def shingle_counts(docs: DataFrame, wanted: ShingleFilter, text: str = "text") -> DataFrame:
    """How often each wanted shingle stands in the corpus: ``size``, ``shingle``, ``seen``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                starts, ends, _ = word_bounds(data, offsets, ALNUM)
                for size, _, hashes in wanted.found(SubstringHashes(data, lower=True).between(starts, ends)):
                    values, counts = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), size, np.int32)), pa.array(values.view(np.int64)), pa.array(counts)],
                                                     names=["size", "shingle", "seen"])

    parts = docs.select(text).mapInArrow(run, "size int, shingle long, seen long")
    return parts.groupBy("size", "shingle").agg(F.sum("seen").alias("seen"))


def _shingle_size(n_words: Column) -> Column:
    return F.least(n_words, F.lit(SHINGLE_WORDS))


def rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to every window its rarest ``shingle``, that shingle's ``offset`` and ``size``."""
    places = windows.select("window", "n_words", _shingle_size(F.col("n_words")).alias("size"),
                            F.posexplode("shingles").alias("offset", "shingle")).distinct()
    order = Window.partitionBy("window").orderBy(F.coalesce("seen", F.lit(0)), "offset")
    rarest = (places.join(counts, ["size", "shingle"], "left").withColumn("_rank", F.row_number().over(order))
              .where("_rank = 1").select("window", "size", "shingle", "offset"))
    return windows.select("item", "window", "n_words").distinct().join(rarest, "window")


def _candidates(docs: DataFrame, wanted: ShingleFilter, words: int, key: str, text: str) -> DataFrame:
    """Each document's number of words and its places of wanted shingles with the words around them."""
    place = pa.struct([("size", pa.int32()), ("shingle", pa.int64()), ("at", pa.int64()), ("from", pa.int64()), ("around", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                starts, ends, firsts = word_bounds(data, offsets, ALNUM)
                places: list[list[dict]] = [[] for _ in offsets[1:]]
                raw = None
                for size, at, hashes in wanted.found(SubstringHashes(data, lower=True).between(starts, ends)):
                    raw = raw or _lowered(data).tobytes()
                    owners = np.searchsorted(firsts, at, side="right") - 1
                    inside = at + size <= firsts[owners + 1]
                    for w, doc, h in zip(at[inside].tolist(), owners[inside].tolist(), hashes[inside].view(np.int64).tolist(), strict=True):
                        low, high = max(firsts[doc], w - words + size), min(firsts[doc + 1], w + words)
                        around = b" ".join(raw[starts[x] : ends[x]] for x in range(low, high)).decode()
                        places[doc].append({"size": size, "shingle": h, "at": w - firsts[doc], "from": low - firsts[doc], "around": around})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(places)), pa.array(np.diff(firsts)), pa.array(places, pa.list_(place))],
                                                 names=["doc", "n_words", "places"])

    source = docs.select(F.col(key).alias("doc"), text)
    return source.mapInArrow(run, f"doc {source.schema['doc'].dataType.simpleString()}, n_words long, "
                                  "places array<struct<size:int,shingle:long,at:long,from:long,around:string>>")


def contaminated_words(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: ``n_words``, the sorted ``hit_words`` inside any item window, and the sorted ``items`` found.

    An item with fewer than ``words`` words, but not none, is one window.
    """
    windows = written(item_windows(items, words, item_key, item_text))
    shingles = windows.select(_shingle_size(F.col("n_words")).alias("size"), F.explode("shingles").alias("shingle"))
    rarest = written(rarest_shingles(windows, shingle_counts(docs, ShingleFilter(shingles), text)))
    found = _candidates(docs, ShingleFilter(rarest), words, key, text)
    places = found.select("doc", F.col("n_words").alias("doc_words"), F.explode_outer("places").alias("p")).select("doc", "doc_words", "p.*")
    start, skipped = F.col("at") - F.col("offset"), F.col("at") - F.col("offset") - F.col("from")
    same_words = F.array_join(F.slice(F.split("around", " "), (skipped + 1).cast("int"), F.col("n_words")), " ") == F.col("window")
    hits = (places.join(rarest, ["size", "shingle"], "left")
            .withColumn("hit", F.when((skipped >= 0) & (start + F.col("n_words") <= F.col("doc_words")), same_words).otherwise(False)))
    return (hits.groupBy("doc", "doc_words")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("hit"), F.sequence(start, start + F.col("n_words") - 1)))))).alias("hit_words"),
                 F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("item")))).alias("items"))
            .select(F.col("doc").alias(key), F.col("doc_words").alias("n_words"), "hit_words", "items"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of which items."""
    found = contaminated_words(table(spark, tables_dir, "documents", "doc_id", "text"), table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
