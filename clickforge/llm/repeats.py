"""Passages that repeat across a corpus, by sorting suffixes one bucket at a time.

A byte goes if a string of ``length`` bytes that covers it also starts earlier:
in a text with a smaller key, or earlier in the same text. Sorting every suffix
of a corpus to that depth would move the corpus a hundred times over. Instead:

1. A cover sample is taken: the position of the smallest gram hash in every
   string of ``length`` bytes. Like a difference cover it has the property that
   equal strings hold a sampled position at the same offset, but it needs one
   position in about thirty. A sample's rank is its gram's hash; a suffix whose
   sample has a rank of its own can't repeat and is done.
2. The suffixes left are put into buckets by the rank of their sample. A bucket
   is sorted on its own, in corpus order among equals, so the first of each run
   of ties is the one to keep. Only the suffixes of one bucket that differ are
   held in memory.
3. Each text gets its repeated stretches back and loses them.

Null texts count as empty; texts shorter than ``length`` bytes stay whole. Keys
must be longs without repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.bytetext import SubstringHashes, mix, text_blocks
from clickforge.llm.tables import table, written

LENGTH = 100
#: Very long texts are searched in overlapping parts of this many bytes.
PART_BYTES = 1 << 22
_AT_BITS = np.uint64(23)


def _gram(length: int) -> int:
    return max(1, length * 2 // 5)


def cover_sample(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that share their sampled position: the first start, the last start and the sample's rank."""
    gram = _gram(length)
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    ranks = mix(SubstringHashes(data).rolling(gram))
    lowest = (ranks >> _AT_BITS << _AT_BITS) | np.arange(len(ranks), dtype=np.uint64)
    span = 1
    while span < length - gram + 1:  # the minimum over twice as many positions, or over the few that are missing
        step = min(span, length - gram + 1 - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    at = (lowest & ((np.uint64(1) << _AT_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:strings] == text[length - 1 :]
    new = np.ones(strings, bool)
    new[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    last = np.ones(strings, bool)
    last[:-1] = new[1:] | ~inside[1:]
    return starts, np.flatnonzero(last & inside), ranks[at[starts]]


def _parts(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    if len(data) <= PART_BYTES:
        yield 0, data, offsets
        return
    for low in range(0, len(data), PART_BYTES):
        part = data[low : low + PART_BYTES + length - 1]
        yield low, part, np.array([0, len(part)])


def sampled_runs(docs: DataFrame, length: int) -> DataFrame:
    """``rank``, ``doc``, the first string's ``start`` and how many ``more`` strings follow it, for every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, data, offsets in text_blocks(batch.column(1)):
                for low, part, cuts in _parts(data, offsets, length):
                    starts, lasts, ranks = cover_sample(part, cuts, length)
                    owners = np.searchsorted(cuts, starts, side="right") - 1
                    yield pa.RecordBatch.from_arrays([pa.array(ranks.view(np.int64)), pa.array(docs[first + owners]), pa.array(low + starts - cuts[owners]),
                                                      pa.array((lasts - starts).astype(np.int16))], names=["rank", "doc", "start", "more"])

    return docs.mapInArrow(run, "rank long, doc long, start long, more short")


def _suffixes(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts with their runs become one row per run with the bytes that its strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            fields = runs.flatten()
            ranks, starts, more = (fields.field(i).to_numpy() for i in range(3))
            cuts = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
            docs = np.repeat(batch.column(0).to_numpy(), np.diff(cuts))
            for first, data, offsets in text_blocks(batch.column(1)):
                a, z = cuts[first], cuts[first + len(offsets) - 1]
                for low in range(a, z, 5000):
                    own = slice(low, min(z, low + 5000))
                    begins = starts[own] + offsets[np.searchsorted(cuts, np.arange(own.start, own.stop), side="right") - 1 - first]
                    sizes = more[own].astype(np.int64) + length
                    ends = np.cumsum(sizes)
                    covered = data[np.arange(ends[-1]) + np.repeat(begins - ends + sizes, sizes)]
                    held = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(covered)])
                    yield pa.RecordBatch.from_arrays([pa.array(ranks[own]), pa.array(docs[own]), pa.array(starts[own]), held], names=["rank", "doc", "start", "covered"])

    return run


def _sort_buckets(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Suffixes in order of bucket and corpus become the stretches that also start earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            ranks = batch.column(0).to_numpy()
            for first, data, offsets in text_blocks(batch.column(3).cast(pa.large_binary()).view(pa.large_string()), block_rows=20_000):
                own = ranks[first : first + len(offsets) - 1]
                suffixes = mix(SubstringHashes(data).rolling(length))
                row = np.repeat(np.arange(len(own)), np.diff(offsets))[: len(suffixes)]
                place = np.flatnonzero(np.arange(len(suffixes)) + length <= offsets[row + 1])
                suffixes, row = suffixes[place], row[place]
                order = np.argsort(suffixes, kind="stable")
                ties = np.zeros(len(suffixes), bool)
                ties[order[1:]] = suffixes[order[1:]] == suffixes[order[:-1]]
                begun = int(np.searchsorted(row, np.searchsorted(own != bucket, True))) if bucket is not None else 0
                if begun:
                    ties[:begun] |= np.isin(suffixes[:begun], seen)
                last = suffixes[own[row] == own[-1]]
                seen = np.union1d(seen, last) if bucket == own[-1] else np.unique(last)
                bucket = own[-1]
                new, end = ties.copy(), ties.copy()
                follows = (row[1:] == row[:-1]) & ties[:-1] & ties[1:]
                new[1:] &= ~follows
                end[:-1] &= ~follows
                new, end = np.flatnonzero(new), np.flatnonzero(end)
                docs, starts = (batch.column(i).to_numpy()[first + row[new]] for i in (1, 2))
                low = starts + place[new] - offsets[row[new]]
                yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(low), pa.array(low + end - new + length)], names=["doc", "low", "high"])

    return run


def repeated_stretches(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and the ``stretches`` (``low`` up to ``high``, in bytes, perhaps overlapping) of it that also start earlier."""
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rank = Window.partitionBy("rank").orderBy("rank")
    shared = (F.lag("rank").over(rank).isNotNull()) | (F.lead("rank").over(rank).isNotNull())
    runs = written(sampled_runs(texts, length).withColumn("_shared", shared).where("_shared").drop("_shared"))
    by_text = runs.groupBy("doc").agg(F.collect_list(F.struct("rank", "start", "more")).alias("runs"))
    suffixes = texts.join(by_text, "doc").mapInArrow(_suffixes(length), "rank long, doc long, start long, covered binary")
    buckets = suffixes.repartition("rank").sortWithinPartitions("rank", "doc", "start")
    found = written(buckets.mapInArrow(_sort_buckets(length), "doc long, low long, high long"))
    return found.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("stretches"))


def merged(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching stretches as one, in order."""
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.maximum.accumulate(high[order])
    new = np.ones(len(low), bool)
    new[1:] = low[1:] > high[:-1]
    return low[new], high[np.append(np.flatnonzero(new)[1:] - 1, len(high) - 1)] if len(low) else high


def whole_characters(data: bytes, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches shrunk to characters that lie in them whole."""
    inner = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    low, high = low.copy(), high.copy()
    for i in range(len(low)):
        while inner(low[i]):
            low[i] += 1
        while high[i] > low[i] and inner(high[i]):
            high[i] -= 1
    return low, high


def _each_text(docs: DataFrame, length: int, key: str, text: str) -> DataFrame:
    found = repeated_stretches(docs, length, key, text)
    return docs.join(found.withColumnRenamed("doc", "_doc"), F.col(key) == F.col("_doc"), "left").drop("_doc")


def _kept(text: str | None, stretches: list[dict] | None, characters: bool) -> tuple[bytes, bytes, int]:
    """The text's bytes, those that stay, and the number of stretches removed."""
    data = (text or "").encode()
    if not stretches:
        return data, data, 0
    low, high = merged(*(np.array([x[k] for x in stretches]) for k in ("low", "high")))
    if characters:
        low, high = whole_characters(data, low, high)
    return data, b"".join(data[a:z] for a, z in zip([0, *high], [*low, len(data)])), len(low)


def without_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns with every repeated passage taken out of ``text``, in whole characters."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index(text)
        for batch in batches:
            texts = [None if t is None else _kept(t, s, True)[1].decode() for t, s in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(columns))], names=columns)

    return _each_text(docs, length, key, text).mapInArrow(run, docs.schema)


def repeat_digests(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its bytes, the removed bytes and stretches, and the SHA-256 of what stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, s in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, spans = _kept(t.as_py(), s.as_py(), False)
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], pa.int64() if i < 3 else pa.string()) for i in range(4))],
                                             names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _each_text(docs.select(key, text), length, key, text).mapInArrow(run, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes stay only where they come first."""
    return repeat_digests(table(spark, tables_dir, "documents", "doc_id", "text"))
