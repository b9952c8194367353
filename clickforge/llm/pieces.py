"""SentencePiece encoding that keeps every piece's place in the original text.

A model first normalises a text: at each position the longest entry of its
compiled character map is replaced, white space becomes a visible mark and a
dummy mark is put in front. :class:`Normalizer` does that and records, for each
normalised byte, the original byte it came from. A piece covers a known number
of normalised bytes, so its original span follows from that record.

Empty and null texts have no pieces, only the begin and end ids. Spans are byte
offsets into the UTF-8 text; the begin and end ids span nothing.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from clickforge.llm.tables import table

MODEL_NAME = "piece_bpe_32k.model"
SPACE, MARK = b" ", "▁"
_CHUNKS = re.compile(" +[^ ]*")


class Normalizer:
    """Longest-prefix normalisation with a record of where each byte came from."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        self.spec = spec
        blob = spec.precompiled_charsmap
        self._units: tuple[int, ...] = ()
        if blob:
            size = struct.unpack_from("<I", blob)[0]
            self._units = struct.unpack_from(f"<{size // 4}I", blob, 4)
            self._strings = blob[4 + size :]

    @property
    def changes_characters(self) -> bool:
        return bool(self._units) or self.spec.remove_extra_whitespaces

    def _prefix(self, text: bytes, at: int) -> tuple[bytes, int]:
        """The replacement for the longest mapped prefix at ``at``, and the prefix's length."""
        found = None
        if self._units:
            # A double-array trie: a unit holds its label, an offset to its children and whether a value follows.
            node = self._child_base(0, self._units[0])
            for n in range(at, len(text)):
                node ^= text[n]
                unit = self._units[node] if node < len(self._units) else 0
                if unit & 0x800000FF != text[n]:
                    break
                node = self._child_base(node, unit)
                if unit >> 8 & 1:
                    found = self._units[node] & 0x7FFFFFFF, n + 1 - at
        if found:
            return self._strings[found[0] : self._strings.index(b"\0", found[0])], found[1]
        lead = text[at]
        length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return text[at : at + length], length

    @staticmethod
    def _child_base(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the original offset of each of its bytes and of its end."""
        source, out, origin = text.encode(), bytearray(), []
        mark = MARK.encode() if self.spec.escape_whitespaces else SPACE
        if source and not self.changes_characters:
            prefix = mark if self.spec.add_dummy_prefix else b""
            wide = np.where(np.frombuffer(source, np.uint8) == SPACE[0], len(mark), 1)
            return prefix + source.replace(SPACE, mark), np.concatenate(
                [np.zeros(len(prefix), np.int64), np.repeat(np.arange(len(source)), wide), [len(source)]])
        squeeze, at = self.spec.remove_extra_whitespaces, 0
        while squeeze and at < len(source):
            piece, length = self._prefix(source, at)
            if piece != SPACE:
                break
            at += length
        if at == len(source):
            return b"", np.zeros(1, np.int64)
        if self.spec.add_dummy_prefix:
            out += mark
            origin += [at] * len(mark)
        after_space = squeeze
        while at < len(source):
            piece, length = self._prefix(source, at)
            if after_space:
                piece = piece.lstrip(SPACE)
            if piece:
                after_space = squeeze and piece.endswith(SPACE)
                piece = piece.replace(SPACE, mark)
                out += piece
                origin += [at] * len(piece)
            at += length
        while squeeze and out.endswith(mark):
            at = origin[-len(mark)]
            del out[-len(mark) :], origin[-len(mark) :]
        return bytes(out), np.array([*origin, at], dtype=np.int64)


class PieceCodec:
    """Encodes and decodes with one model; create it once per task.

    Where the model leaves characters alone and no piece has white space after
    another character, the merges inside one space-separated chunk can't depend
    on its neighbours. Chunks are then encoded once and remembered.
    """

    REMEMBERED, LONGEST = 500_000, 48

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalizer = Normalizer(proto.normalizer_spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        #: Normalised bytes that each id covers; an unknown piece's length depends on the text.
        self.lengths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.CONTROL else -1 if p.type == kinds.UNKNOWN
                                 else len(p.piece.encode()) for p in proto.pieces], dtype=np.int64)
        self._by_chunk = (not self.normalizer.changes_characters and proto.normalizer_spec.add_dummy_prefix
                          and proto.normalizer_spec.escape_whitespaces and proto.trainer_spec.byte_fallback
                          and not any(p.type == kinds.USER_DEFINED or MARK in p.piece.lstrip(MARK) for p in proto.pieces))
        self._known: dict[str, bytes] = {"": np.array([self.processor.piece_to_id(MARK)], "<u4").tobytes()}

    def _chunks(self, text: str) -> list[str]:
        """The text's chunks without their first space mark."""
        text = text.replace(MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [x[1:] for x in _CHUNKS.findall(" " + text)]
        return text.split(" ")

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, without begin and end ids."""
        if not self._by_chunk:
            return [np.array(x, "<u4") for x in self.processor.encode(texts, num_threads=1)]
        if len(self._known) > self.REMEMBERED:
            self._known = {"": self._known[""]}
        chunked = [self._chunks(x) if x else [] for x in texts]
        new = list({x for chunks in chunked for x in chunks if x not in self._known})
        if new:
            ids = self.processor.encode(new, num_threads=1)
            flat, cuts = np.array([i for x in ids for i in x], "<u4").tobytes(), [0]
            for x in ids:
                cuts.append(cuts[-1] + 4 * len(x))
            self._known.update(zip(new, map(flat.__getitem__, map(slice, cuts, cuts[1:])), strict=True))
        out = [np.frombuffer(b"".join(map(self._known.__getitem__, chunks)), "<u4") for chunks in chunked]
        for long in (x for x in new if len(x) > self.LONGEST):
            del self._known[long]
        return out

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Original byte offsets where each id's piece starts and ends."""
        normal, origin = self.normalizer.normalize(text)
        lengths = self.lengths[ids]
        if (lengths < 0).any():
            found = self.processor.encode(text, return_type="proto").pieces
            lengths = np.array([len(p.piece.encode()) if n < 0 else n for p, n in zip(found, lengths, strict=True)])
        ends = np.cumsum(lengths)
        return origin[ends - lengths], origin[ends]

    def encode_framed(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's ids between begin and end ids, and where each id's piece starts and ends in it."""
        for text, ids in zip(texts, self.encode_all([x or "" for x in texts]), strict=True):
            starts, ends = self.spans(text or "", ids)
            last = ends[-1] if len(ends) else 0
            yield self.framed(ids), np.concatenate([[0], starts, [last]]), np.concatenate([[0], ends, [last]])

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())

    def framed(self, ids: np.ndarray) -> np.ndarray:
        """The ids between the model's begin and end ids."""
        return np.concatenate([[self.processor.bos_id()], ids, [self.processor.eos_id()]]).astype("<u4")


def read_model(model_path: str | None = None) -> bytes:
    """The model file's bytes; by default the 32k model in the folder that TOKENIZER_DIR names."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``key``, ``ids`` with begin and end ids, and each id's ``starts`` and ``ends``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = list(codec.encode_framed(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([r[i].astype(np.int32) for r in rows], pa.list_(pa.int32())) for i in range(3))],
                    names=[key, "ids", "starts", "ends"])

    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, ids array<int>, starts array<int>, ends array<int>")


def round_trip_digests(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text and return sizes and SHA-256 digests instead of the ids, texts and spans.

    Spans are digested as start and end of each id in turn, in unsigned 32-bit integers. Repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            counts, digests = [], ([], [], [])
            for part in (batch.column(1).slice(i, 256) for i in range(0, batch.num_rows, 256)):
                for ids, starts, ends in codec.encode_framed(part.to_pylist()):
                    counts.append(len(ids))
                    spans = np.stack([starts, ends], axis=1).astype("<u4")
                    for found, data in zip(digests, (ids.tobytes(), codec.decode(ids).encode(), spans.tobytes()), strict=True):
                        found.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), *(pa.array(x, pa.string()) for x in digests)],
                                             names=[key, "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])

    source = docs.select(key, text)
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids, of the text decoded from them and of the bytes that each id stands for."""
    return round_trip_digests(table(spark, tables_dir, "documents", "doc_id", "text"), read_model())
