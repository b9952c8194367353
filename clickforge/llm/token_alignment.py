"""Which tokens of two tokenizers stand for the same bytes, and how usual each such pair is.

Both tokenizers cut the same bytes. Where both have a token's end, a group of
tokens ends too. In long stretches the two agree token for token, so that the
end offsets are equal at a constant shift of the index. :func:`irregular_groups`
skips such a stretch by comparing ever longer runs at the present shift, walks
through the group that breaks it, and goes on at the new shift.

Null and empty texts have no tokens, nor have texts that a tokenizer doesn't
keep byte for byte. Repeated rows count as documents of their own, and columns
other than the key and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from clickforge.llm import byte_pairs
from clickforge.llm.byte_pairs import BytePairCodec, TokenBytes
from clickforge.llm.pieces import MARK, PieceCodec, read_model
from clickforge.llm.tables import table, written

ROWS_AT_ONCE = 256
#: At most this many pairs are usual enough to be sent to all tasks.
USUAL_PAIRS = 1 << 18


def irregular_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two tokenizations of the same bytes don't agree token for token.

    Takes the byte offsets at which tokens end. Returns one row for each group of
    other than one token on either side, with the indices of its first and last
    tokens (a first, a last, b first, b last), and one row for each two tokens in such
    groups that share bytes.
    """
    wide = a_ends.itemsize
    a, b, a_list, b_list = a_ends.tobytes(), b_ends.tobytes(), a_ends.tolist(), b_ends.tolist()
    groups: list[int] = []
    shared: list[int] = []
    i = j = 0
    while i < len(a):
        probe = 4 * wide
        while i < len(a) and a[i : i + probe] == b[j : j + probe]:
            i, j, probe = i + probe, j + probe, 2 * probe
        if i >= len(a):
            break
        while probe > wide:
            probe //= 2
            if a[i : i + probe] == b[j : j + probe]:
                i, j = i + probe, j + probe
        a_at, b_at = i // wide, j // wide
        groups += a_at, b_at
        a_end, b_end = a_list[a_at], b_list[b_at]
        shared += a_at, b_at
        while a_end != b_end:
            if a_end < b_end:
                a_at += 1
                a_end = a_list[a_at]
            else:
                b_at += 1
                b_end = b_list[b_at]
            shared += a_at, b_at
        groups += a_at, b_at
        i, j = wide * (a_at + 1), wide * (b_at + 1)
    return np.array(groups, np.int64).reshape(-1, 4)[:, [0, 2, 1, 3]], np.array(shared, np.int64).reshape(-1, 2)


def _last_in_group(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Marks the tokens that end a group: all but those before an irregular group's last one."""
    change = np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1)
    return np.cumsum(change[:size]) == 0


class Aligner:
    """Tokenizes with a byte-level and a piece tokenizer and aligns the results."""

    def __init__(self, spec: str, model: bytes):
        self.a, self.b = BytePairCodec(spec, special=False), PieceCodec(model)
        pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
        is_byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.b_table = TokenBytes([bytes([int(p.piece[3:5], 16)]) if p.type == is_byte else p.piece.replace(MARK, " ").encode() for p in pieces])
        # How each id is written, followed by another one of its side, or by the other side or the next group.
        self._written = [f"{i}{end}" for ends, n in ((",|", len(self.a.lengths)), (",;", len(pieces))) for i in range(n) for end in ends]

    def align(self, texts: list[str]) -> pa.StructArray:
        """One row per text; its fields are those of :func:`align_texts`."""
        whole = [" " + x if x else "" for x in texts]
        a, b = self.a.encode_all(whole), self.b.encode_all(texts)
        if self.b_table.joined(np.concatenate(b)) != "".join(whole).encode():
            for i, text in enumerate(whole):
                if self.b_table.joined(b[i]) != text.encode():
                    a[i] = b[i] = a[i][:0]
        a_stops, b_stops = np.cumsum([0, *map(len, a)]), np.cumsum([0, *map(len, b)])
        a, b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        groups, shared = irregular_groups(np.cumsum(self.a.lengths[a]), np.cumsum(self.b_table.lengths[b]))
        a_last, b_last = _last_in_group(len(a), *groups[:, :2].T), _last_in_group(len(b), *groups[:, 2:].T)

        a_ends, b_ends = np.flatnonzero(a_last), np.flatnonzero(b_last)
        regular = np.ones(len(a_ends), dtype=bool)
        regular[np.searchsorted(a_ends, groups[:, 1])] = False
        links = np.concatenate([np.stack([a_ends[regular], b_ends[regular]], axis=1), shared])
        # Distinct pairs of each text, by one sort over all texts.
        text_of = np.searchsorted(a_stops, links[:, 0], side="right") - 1
        pairs, times = np.unique(text_of << 48 | a[links[:, 0]] << 24 | b[links[:, 1]], return_counts=True)
        pair_stops = np.searchsorted(pairs >> 48, np.arange(len(texts) + 1))
        pairs = (pairs >> 24 & 0xFFFFFF) << 32 | pairs & 0xFFFFFF

        # Each group's tokens of one side are written before those of the other.
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + np.append(0, b_ends + 1)[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        line[np.arange(len(b)) + (a_ends + 1)[np.cumsum(b_last) - b_last]] = 2 * (len(self.a.lengths) + b) + b_last
        words = list(map(self._written.__getitem__, line.tolist()))
        cuts = (a_stops + b_stops).tolist()
        lists = [pa.ListArray.from_arrays(pa.array(pair_stops.astype(np.int32)), pa.array(x)) for x in (pairs, times.astype(np.int32))]
        n_groups = np.diff(np.searchsorted(a_ends, a_stops))
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(a_stops)), pa.array(np.diff(b_stops)), pa.array(n_groups),
             pa.array(["".join(words[x:y])[:-1] for x, y in zip(cuts[:-1], cuts[1:], strict=True)], pa.string()), *lists],
            names=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])


@lru_cache(maxsize=1)
def _aligner(spec: str, model: bytes) -> Aligner:
    return Aligner(spec, model)


def align_texts(docs: DataFrame, spec: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text with the groups of tokens that cover the same bytes.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups. ``groups`` lists them
    as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each distinct pair of ids that share
    bytes, the first times 2**32 plus the second, and ``times`` how often it does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(spec, model)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                found = aligner.align([x or "" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *found.flatten()], names=[key, *(f.name for f in found.type)])

    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each ``pair`` of linked ids, the number of texts that hold it, and whether no other pair of its first id has more."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_texts")))
    first = F.shiftright("pair", 32).alias("first")
    # One row for each id of the first tokenizer at most.
    most = F.broadcast(counts.groupBy(first).agg(F.max("n_texts").alias("most")))
    return counts.withColumn("first", first).join(most, "first").select("pair", "n_texts", (F.col("n_texts") == F.col("most")).alias("best"))


def pair_scores(aligned: DataFrame, row: str) -> DataFrame:
    """For each ``row``, over all its links: how many are their first id's usual ones, and the sum of their counts.

    Of the pairs held most often, a bounded number is sent to all tasks; only links of other pairs are shuffled.
    """
    counts = pair_counts(aligned)
    total = counts.agg(F.sum("n_texts")).first()[0] or 0
    is_usual = F.col("n_texts") * USUAL_PAIRS > total  # can't hold for more than USUAL_PAIRS pairs
    usual = F.broadcast(counts.where(is_usual))
    links = aligned.select(row, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(row, F.col("link.pairs").alias("pair"), "link.times")
    scored = links.join(usual, "pair").unionByName(links.join(usual.select("pair"), "pair", "left_anti").join(counts.where(~is_usual), "pair"))
    return scored.groupBy(row).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("times") * F.col("n_texts")).alias("count_sum"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = written(align_texts(docs, byte_pairs.read_spec(), read_model())
                      .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "times"))
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, x: total + x).alias("n_links")
    none = F.lit(0).cast("long")
    return (aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", n_links, "groups_sha256").join(pair_scores(aligned, "row"), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                    F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"))
