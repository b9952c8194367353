"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier per bit, over
hashed byte trigrams, says how likely the bit is set. The language whose
codeword costs least under the classifiers' logistic loss wins; several
classifiers may err before the nearest codeword changes. When a second codeword
is nearly as close, the text is flagged as ambiguous.

Null texts and texts without a letter are ``und`` with score 0. Repeated rows
get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from clickforge.llm.bytetext import mix, text_blocks
from clickforge.llm.tables import table

SLOTS = 4096
#: The classifiers learn from about this many documents, spread evenly over the languages.
TRAINING_ROWS = 4000
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[:0x41] = 0x20  # digits, marks and white space all count as a gap
_FOLD[[0x5B, 0x5C, 0x5D, 0x5E, 0x5F, 0x60, 0x7B, 0x7C, 0x7D, 0x7E, 0x7F]] = 0x20


def trigram_weights(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: unit-length square roots of its trigram counts by slot."""
    texts = len(offsets) - 1
    folded = _FOLD[data]
    grams = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:] if len(data) > 2 else np.zeros(0, np.uint32)
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
    owners = np.repeat(np.arange(texts), np.diff(offsets))[: len(slots)]
    whole = np.arange(2, len(slots) + 2) < offsets[owners + 1]
    whole &= grams != 0x202020
    counts = np.bincount(owners[whole] * SLOTS + slots[whole], minlength=texts * SLOTS).reshape(texts, SLOTS)
    weights = np.sqrt(counts, dtype=np.float32)
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-6)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letter = (_FOLD[data] >= 0x61) & (data < 0x80)
    out = np.diff(np.concatenate([[0], np.cumsum(letter)])[offsets]) > 0
    for i in np.flatnonzero(~out & (np.diff(offsets) > 0)):
        out[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace"))
    return out


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """A row of -1 and 1 per language, chosen so that the closest two rows differ much."""
    if languages == 1:
        return np.ones((1, 1), np.int8)
    bits = max(7, int(np.ceil(10 * np.log2(languages)))) if languages > 4 else 2 ** (languages - 1) - 1
    if languages <= 4:
        rows = np.arange(1, bits + 1)[None] >> np.arange(languages)[:, None] & 1
        return (2 * rows - 1).astype(np.int8)
    random, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = random.choice(np.array([-1, 1], np.int8), (languages, bits))
        code = code[:, np.abs(code.sum(0, dtype=int)) < languages]
        distances = (code.shape[1] - code.astype(int) @ code.T) // 2 + np.eye(languages, dtype=int) * bits
        if distances.min() > apart:
            best, apart = code, distances.min()
    return best


class LanguageModel:
    """Codewords and one column of trigram weights per bit."""

    def __init__(self, languages: list[str], code: np.ndarray, weights: np.ndarray):
        self.languages, self.code, self.weights = languages, code.astype(np.float32), weights

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, rounds: int = 300) -> LanguageModel:
        """Logistic regression for every bit at once, by gradient descent with momentum."""
        languages = sorted(set(labels.tolist()))
        code = codewords(len(languages))
        wanted = code[np.searchsorted(languages, labels)].astype(np.float32)
        features = np.hstack([features, np.ones((len(features), 1), np.float32)])
        weights = np.zeros((features.shape[1], code.shape[1]), np.float32)
        speed = np.zeros_like(weights)
        for _ in range(rounds):
            pull = wanted / (1 + np.exp(np.clip(wanted * (features @ weights), -30, 30)))
            speed = 0.9 * speed + features.T @ pull / len(features)
            weights += 4 * speed
        return cls(languages, code, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword's number for each row, and its share against all others."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        losses = np.stack([np.logaddexp(0, -margins * row).sum(1) for row in self.code], axis=1)
        near = np.exp(losses.min(1, keepdims=True) - losses)
        return losses.argmin(1), (1 / near.sum(1)).astype(np.float64)


def _trigrams(rows: DataFrame, label: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                weights = [x.astype(np.float16).tobytes() for x in trigram_weights(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(weights)), pa.array(weights, pa.binary())], names=["label", "weights"])

    found = rows.select(F.col(label).alias("label"), text).mapInArrow(run, "label string, weights binary").toPandas().sort_values(["label", "weights"])
    features = np.frombuffer(b"".join(found["weights"]), np.float16).reshape(len(found), SLOTS).astype(np.float32)
    return features, found["label"].to_numpy(dtype=str)


def fit_languages(docs: DataFrame, label: str = "lang", text: str = "text", key: str = "doc_id", rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from about ``rows`` labelled texts, chosen by a hash of ``key``; None if there are none."""
    labelled = docs.where(F.col(label).isNotNull() & (F.length(text) > 0))
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return None
    each = rows / len(counts)
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, each / n))))
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) < share[F.col(label)] * (1 << 30)
    return LanguageModel.fit(*_trigrams(labelled.where(drawn), label, text))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` (0 to 1) and ``ambiguous``; columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "ambiguous")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in text_blocks(batch.column(kept.index(text))):
                known = has_letter(data, offsets)
                if model is None:
                    known[:] = False
                    best, score = np.zeros(len(known), int), np.zeros(len(known))
                else:
                    best, score = model.predict(trigram_weights(data, offsets))
                names += [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                scores.append(np.where(known, score, 0.0))
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores), pa.array(scores < AMBIGUOUS_BELOW)],
                                             names=[*kept, "lang_pred", "lang_score", "ambiguous"])

    source = docs.select(*kept)
    schema = StructType([*source.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()),
                         StructField("ambiguous", BooleanType())])
    return source.mapInArrow(run, schema)


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those with a known one."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "ambiguous")
