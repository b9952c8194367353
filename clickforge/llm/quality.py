"""A text quality classifier that people can read: additive lookup tables.

Each text is described by a few numbers. The score is a sum of one table entry
per number and one per chosen pair of numbers, squashed to 0..1. The tables are
learnt by boosting: in every round each number in turn gets a tree of a few
leaves fitted to what the sum still gets wrong, and the tree is added to the
number's table. Pairs follow once the single tables stand. Scoring is a lookup
and a sum, however many rounds were learnt.

Empty and null texts have well-defined numbers (all zero) and thus a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.bytetext import NON_SPACE, SubstringHashes, text_blocks, word_bounds
from clickforge.llm.tables import table

FEATURES = ("words", "word_length", "letters", "digits", "marks", "capitals", "new_words", "repeated_word", "lines", "repeated_lines",
            "marked_words", "bare_marks", "long_words", "non_ascii")
#: The tables are learnt from about this many labelled documents.
TRAINING_ROWS = 20_000
GOOD_FROM = 0.7
BINS, PAIR_BINS, PAIRS = 32, 8, 6

_IS = {name: np.array([test(chr(b)) if b < 128 else name in ("letter", "other") for b in range(256)]) for name, test in {
    "letter": str.isalpha, "digit": str.isdigit, "capital": str.isupper, "mark": lambda c: c.isprintable() and not c.isalnum() and c != " ",
    "other": lambda c: False}.items()}
_NEW_LINE = np.arange(256) != ord("\n")


def _repeats(owners: np.ndarray, values: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text: how many distinct values it has, and how often its commonest one stands."""
    order = np.lexsort([values, owners])
    owners, values = owners[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    most = np.zeros(texts)
    np.maximum.at(most, owners[first], np.diff(np.append(first, len(values))))
    return np.bincount(owners[first], minlength=texts), most


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text."""
    texts = len(offsets) - 1
    starts, ends, firsts = word_bounds(data, offsets, NON_SPACE)
    hashes = SubstringHashes(data, lower=True)
    owners = np.repeat(np.arange(texts), np.diff(firsts))
    sums = {name: np.concatenate([[0], np.cumsum(kind[data])]) for name, kind in _IS.items()}
    share = {name: np.diff(x[offsets]) / np.maximum(np.diff(offsets), 1) for name, x in sums.items()}
    words = np.diff(firsts)
    some = np.maximum(words, 1)
    distinct, commonest = _repeats(owners, hashes.between(starts, ends), texts)
    letters, marks = (sums[x][ends] - sums[x][starts] for x in ("letter", "mark"))
    line_starts, line_ends, line_firsts = word_bounds(data, offsets, _NEW_LINE)
    lines = np.diff(line_firsts)
    distinct_lines, _ = _repeats(np.repeat(np.arange(texts), lines), hashes.between(line_starts, line_ends), texts)
    of_words = lambda flag: np.bincount(owners[flag], minlength=texts) / some
    return np.column_stack([
        np.log1p(words), np.bincount(owners, ends - starts, texts) / some, share["letter"], share["digit"], share["mark"], share["capital"],
        distinct / some, commonest / some, np.log1p(lines), 1 - distinct_lines / np.maximum(lines, 1),
        of_words(marks >= 2), of_words(letters == 0), of_words(ends - starts > 20), share["other"]]).astype(np.float32)


def _tree(pull: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Fit at most ``leaves`` runs of neighbouring bins to the gradients; each bin's step."""
    pull, weight = np.append(0, np.cumsum(pull)), np.append(0, np.cumsum(weight))
    gain = lambda a, z: (pull[z] - pull[a]) ** 2 / (weight[z] - weight[a] + 1)
    cuts = [0, len(pull) - 1]
    for _ in range(leaves - 1):
        best, at = 1e-9, None
        for a, z in zip(cuts, cuts[1:]):
            mid = np.arange(a + 1, z)
            if len(mid):
                more = gain(a, mid) + gain(mid, z) - gain(a, z)
                if more.max() > best:
                    best, at = more.max(), mid[more.argmax()]
        if at is None:
            break
        cuts = sorted([*cuts, at])
    step = np.zeros(len(pull) - 1)
    for a, z in zip(cuts, cuts[1:]):
        step[a:z] = (pull[z] - pull[a]) / (weight[z] - weight[a] + 1)
    return step


class AdditiveModel:
    """Lookup tables over binned features and over some pairs of them."""

    def __init__(self, edges: list[np.ndarray], pair_edges: list[np.ndarray], base: float):
        self.edges, self.pair_edges, self.base = edges, pair_edges, base
        self.tables = [np.zeros(len(e) + 1) for e in edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def _bins(self, features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(edges)]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.15) -> AdditiveModel:
        quantiles = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) for x in features.T]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        model = cls(quantiles(BINS), quantiles(PAIR_BINS), float(np.log(share / (1 - share))))
        bins, sums = model._bins(features, model.edges), np.full(len(labels), model.base)

        def errors() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-sums))
            return labels - p, p * (1 - p)

        for _ in range(rounds):
            for own, entries in zip(bins, model.tables, strict=True):
                pull, weight = errors()
                step = rate * _tree(np.bincount(own, pull, len(entries)), np.bincount(own, weight, len(entries)))
                entries += step
                sums += step[own]
        coarse = model._bins(features, model.pair_edges)
        joint = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a, b in combinations(range(features.shape[1]), 2)}
        cells = PAIR_BINS * PAIR_BINS
        pull, weight = errors()
        gain = {k: (np.bincount(x, pull, cells) ** 2 / (np.bincount(x, weight, cells) + 1)).sum() for k, x in joint.items()}
        model.pairs = {k: np.zeros(cells) for k in sorted(gain, key=gain.get, reverse=True)[:PAIRS]}
        for _ in range(rounds // 4):
            for k, entries in model.pairs.items():
                pull, weight = errors()
                pull, weight = (np.bincount(joint[k], x, cells).reshape(PAIR_BINS, PAIR_BINS) for x in (pull, weight))
                cut = _tree(pull.sum(1), weight.sum(1), 2)
                step = np.zeros_like(pull)  # one cut along the first feature, then cuts along the second on either side
                for side in (cut == cut[0], cut != cut[0]):
                    if side.any():
                        step[side] = _tree(pull[side].sum(0), weight[side].sum(0), 2)
                step = rate * step.ravel()
                entries += step
                sums += step[joint[k]]
        return model

    def score(self, features: np.ndarray) -> np.ndarray:
        sums = np.full(len(features), self.base)
        for own, entries in zip(self._bins(features, self.edges), self.tables, strict=True):
            sums += entries[own]
        coarse = self._bins(features, self.pair_edges)
        for (a, b), entries in self.pairs.items():
            sums += entries[coarse[a] * PAIR_BINS + coarse[b]]
        return 1 / (1 + np.exp(-sums))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text", label: str = "quality") -> AdditiveModel:
    """Learn the tables from about ``rows`` labelled texts, chosen by a hash of ``key``.

    Without any labelled text the model scores everything 0.5.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.col(key), F.lit(29)), F.lit(1 << 30)) < share * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                rows = describe(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), *(pa.array(x) for x in rows.T)], names=["label", *FEATURES])

    # About ``rows`` narrow rows: small enough to send to every task.
    texts = docs.select(key, text).join(F.broadcast(drawn), key).select("_label", text)
    found = texts.mapInArrow(run, ", ".join(["label double", *(f"{x} float" for x in FEATURES)])).toPandas().sort_values(["label", *FEATURES])
    if found.empty:
        return AdditiveModel([np.zeros(0)] * len(FEATURES), [np.zeros(0)] * len(FEATURES), 0.0)
    return AdditiveModel.fit(found[list(FEATURES)].to_numpy(), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key`` and ``score``, higher for better texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(describe(data, offsets)) for _, data, offsets in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=[key, "score"])

    source = docs.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(docs, table(spark, tables_dir, "labels", "doc_id", "quality").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
