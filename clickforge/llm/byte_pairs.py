"""Byte-pair encoding by backtracking over longest token matches.

Merging pairs in order of rank, the usual way to encode, rescans a word after
every merge. A sequence of tokens is that method's result exactly when each two
neighbours stay apart if merged on their own. :class:`BytePairCodec` therefore
takes the longest token at each place, found by an Aho-Corasick automaton, asks
whether it may follow the token before it, and steps back where no token may.
Every place is given up at most once, so the time is linear in the word.

Null and empty texts have no tokens. Repeated rows are encoded each on its own,
and columns other than the key and the text are not read.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickforge.llm.tables import table

SPEC_NAME = "byte_bpe_50k.json"
ROWS_AT_ONCE = 256
_WHITE_RUN = re.compile(r"\s\s")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: The tokenizer's words where all characters are below U+0100: contractions, letters, digits, other signs, white space.
_LETTERS, _DIGITS, _WHITE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_LATIN_WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_WHITE}{_LETTERS}{_DIGITS}]+"
                          f"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def byte_letters() -> list[str]:
    """The visible character that stands for each byte: itself where it can be seen, else the next from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return [chr(b) if b in seen else chr(0x100 + hidden.index(b)) for b in range(256)]


class TokenAutomaton:
    """An Aho-Corasick automaton over tokens' bytes, as tables that many words pass through together."""

    def __init__(self, tokens: list[bytes]):
        parent, byte, depth, children = [0], [0], [0], {}
        node_of = np.zeros(len(tokens), np.int64)
        for i, token in enumerate(tokens):
            node = 0
            for b in token:
                step = node << 8 | b
                node = children.get(step, 0)
                if not node:
                    node = children[step] = len(parent)
                    parent.append(step >> 8)
                    byte.append(b)
                    depth.append(depth[step >> 8] + 1)
            node_of[i] = node
        parent, byte, depth = map(np.array, (parent, byte, depth))
        token_at = np.full(len(parent), -1)
        token_at[node_of] = np.arange(len(tokens))
        token_at[0] = -1

        #: The next state for each state and byte.
        self.next = np.zeros((len(parent), 256), np.int32)
        #: The token that ends in a state, the longest one if there are several; and each token's longest token that ends it.
        self.ending, self.tail = token_at.copy(), np.full(len(tokens), -1)
        #: Each token's longest token that begins it.
        self.shorter = np.full(len(tokens), -1)
        beginning = token_at.copy()
        fall = np.zeros(len(parent), np.int64)
        for level in range(1, depth.max() + 1):
            nodes = np.flatnonzero(depth == level)
            above = parent[nodes]
            fall[nodes] = self.next[above, byte[nodes]]  # where the parent's own fall leads
            self.next[above, byte[nodes]] = nodes
            self.next[nodes] = self.next[fall[nodes]]
            whole = token_at[nodes] >= 0
            self.tail[token_at[nodes[whole]]] = self.ending[fall[nodes[whole]]]
            self.ending[nodes[~whole]] = self.ending[fall[nodes[~whole]]]
            self.shorter[token_at[nodes[whole]]] = beginning[above[whole]]
            beginning[nodes[~whole]] = beginning[above[~whole]]
        self.lengths = np.array([len(t) for t in tokens])

    def longest_matches(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The longest token from each byte on, -1 at the byte between words; ``starts`` has one entry more than words."""
        longest = np.full(len(data), -1)
        at, stops = starts[:-1], starts[1:] - 1
        state = np.zeros(len(at), np.int64)
        while len(at):
            inside = at < stops
            at, stops, state = at[inside], stops[inside], state[inside]
            state = self.next[state, data[at]]
            last, token = at, self.ending[state]
            while len(token):
                found = token >= 0
                last, token = last[found], token[found]
                longest[last + 1 - self.lengths[token]] = token  # for one start, a later end is a longer token
                token = self.tail[token]
            at = at + 1
        return longest


class TokenBytes:
    """All tokens' bytes in one array, read by offset."""

    def __init__(self, tokens: list[bytes]):
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self._offsets = np.cumsum(self.lengths) - self.lengths

    def joined(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self._offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ids) else 0)
        return self._bytes[places].tobytes()


class BytePairCodec:
    """Encodes and decodes with one byte-level tokenizer file.

    ``special``: whether strings such as an end-of-text mark become their own
    token where a text holds them; otherwise they are ordinary text.
    """

    REMEMBERED, LONGEST = 300_000, 48

    def __init__(self, spec: str, special: bool = True):
        fields = json.loads(spec)
        model, added = fields["model"], fields["added_tokens"]
        if (model["type"] != "BPE" or model.get("ignore_merges") or fields["normalizer"]
                or (fields["pre_tokenizer"] or {}).get("type") != "ByteLevel" or fields["pre_tokenizer"]["add_prefix_space"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level tokenizers are supported")
        self._split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in added} if special else {}
        self._at_special = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")

        ids = {token: i for token, i in model["vocab"].items() if token not in {t["content"] for t in added}}
        size = 1 + max([*ids.values(), *(t["id"] for t in added)])
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left, right, whole = (np.array([ids[x] for x in side], np.int64) for side in (*zip(*merges), map("".join, merges)))
        self._rank, self._first_part, self._last_part = (np.full(size, -1) for _ in range(3))
        self._rank[whole], self._first_part[whole], self._last_part[whole] = np.arange(len(merges)), left, right
        self._merge_ranks = np.argsort(left << 32 | right)
        self._merges = (left << 32 | right)[self._merge_ranks]
        self._pairs, self._apart = np.array([-1]), np.array([False])

        self._byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = bytes(map(self._byte_of.__getitem__, token))
        self._mergeable = list(tokens)
        for t in added:
            tokens[t["id"]] = t["content"].encode()
        self.table = TokenBytes(tokens)
        self.lengths = self.table.lengths

        self._words: dict[bytes, bytes] = {}
        self._known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    @cached_property
    def _automaton(self) -> TokenAutomaton:
        return TokenAutomaton(self._mergeable)  # not needed to decode

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of two tokens in order of rank gives the two tokens again, for many pairs."""
        pairs = left << 32 | right
        place = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        new = np.unique(pairs[self._pairs[place] != pairs])
        if len(new):
            if len(self._pairs) > self.REMEMBERED:
                new = np.unique(pairs)
                self._pairs, self._apart = new[:0], self._apart[:0]
            order = np.argsort(np.concatenate([self._pairs, new]), kind="stable")
            self._apart = np.concatenate([self._apart, self._borders_hold(new >> 32, new & 0xFFFFFFFF)])[order]
            self._pairs = np.concatenate([self._pairs, new])[order]
            place = np.searchsorted(self._pairs, pairs)
        return self._apart[place]

    def _borders_hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Merges are undone from the last to the first. A pair at the border would have been
        # merged if its rank came before the merge that ended the pair. Of equal ranks, merges
        # further left come first: that is the one inside the left token, then the border's own.
        holds = np.ones(len(left), dtype=bool)
        rows, ended = np.arange(len(left)), np.full(len(left), np.iinfo(np.int64).max)
        while len(rows):
            pairs = left << 32 | right
            place = np.minimum(np.searchsorted(self._merges, pairs), len(self._merges) - 1)
            broken = (self._merges[place] == pairs) & (2 * self._merge_ranks[place] < ended)
            holds[rows[broken]] = False
            made_left, made_right = 2 * self._rank[left], 2 * self._rank[right] + 1
            ended = np.maximum(made_left, made_right)
            left, right = (np.where(made_left > made_right, self._last_part[left], left),
                           np.where(made_left > made_right, right, self._first_part[right]))
            going = ~broken & (ended >= 0)
            rows, ended, left, right = rows[going], ended[going], left[going], right[going]
        return holds

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers.

        All words advance together, each by one decision at a time.
        """
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        longest = self._automaton.longest_matches(np.frombuffer(b"\0".join(words) + b"\0", np.uint8), starts)
        starts, stops = starts[:-1], starts[1:] - 1

        # The bytes up to a place have one encoding only, so one token is kept for each place where it ends.
        ending, given_up = np.full(len(longest), -1), np.zeros(len(longest), dtype=bool)
        start, at, token = starts, starts, longest[starts]
        while len(at):
            end = at + self.lengths[token]
            before = np.where(at > start, ending[at], -1)
            fits = ~given_up[end]
            asked = np.flatnonzero(fits & (before >= 0))
            fits[asked] = self.stay_apart(before[asked], token[asked])
            ending[end[fits]] = token[fits]
            shorter = self._automaton.shorter[token]
            back = ~fits & (shorter < 0)
            given_up[at[back]] = True
            token = np.where(fits, longest[end], np.where(back, before, shorter))
            at = np.where(fits, end, at)
            at[back] -= self.lengths[token[back]]
            going = token >= 0  # the place after a word has no longest token
            start, at, token = start[going], at[going], token[going]

        used, start, at = np.zeros(len(longest), dtype=bool), starts, stops
        while len(at):
            used[at] = True
            at = at - self.lengths[ending[at]]
            start, at = start[at > start], at[at > start]
        ends = np.flatnonzero(used)
        ids = ending[ends].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(ends, np.append(starts, len(longest)), side="right")).tolist()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _chunks(self, text: str) -> list[str]:
        """The text cut before each space that follows other than white space; all but the first lose that space.

        No word of the tokenizer's pattern reaches over such a place.
        """
        if _WHITE_RUN.search(text):
            first, *rest = _BEFORE_SPACE.split(text)
            return [first, *(x[1:] for x in rest)]
        return text.split(" ")

    def _words_of(self, text: str) -> list[bytes]:
        """The tokenizer's words of a text."""
        if text.isascii() or max(text) < "\u0100":
            return [word.encode() for word in _LATIN_WORDS.findall(text)]
        return [bytes(map(self._byte_of.__getitem__, word)) for word, _ in self._split(text)]

    def _learn(self, chunks: set[str], spaced: bool) -> list[str]:
        """Add new chunks to those known; returns the long ones, which are to be forgotten after use."""
        known, start = self._known[spaced], " " if spaced else ""
        new = {chunk: self._words_of(start + chunk) for chunk in chunks.difference(known)}
        words = list(set(chain.from_iterable(new.values())).difference(self._words))
        if words:
            self._words.update(zip(words, self.merge(words), strict=True))
        known.update((chunk, b"".join(map(self._words.__getitem__, found))) for chunk, found in new.items())
        for long in (x for x in words if len(x) > self.LONGEST):
            del self._words[long]
        return [x for x in new if len(x) > self.LONGEST]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids."""
        if self._special and any(s in x for x in texts for s in self._special):
            return [self._encode_with_special(x) for x in texts]
        if sum(map(len, self._known)) > self.REMEMBERED:
            self._known = ({}, {})
            self._words.clear()
        first, rest = [], []
        for chunks in map(self._chunks, texts):
            first.append(chunks[0])
            del chunks[0]
            rest.append(chunks)
        long = self._learn(set(first), spaced=False), self._learn(set().union(*rest), spaced=True)
        bare, spaced = self._known
        out = [np.frombuffer(bare[a] + b"".join(map(spaced.__getitem__, b)), "<u4") for a, b in zip(first, rest, strict=True)]
        for known, chunks in zip(self._known, long, strict=True):
            for chunk in chunks:
                del known[chunk]
        return out

    def _encode_with_special(self, text: str) -> np.ndarray:
        parts = self._at_special.split(text)
        marks = [np.array([self._special[x]], "<u4") for x in parts[1::2]] + [np.zeros(0, "<u4")]
        plain, self._special = self._special, {}
        try:
            between = self.encode_all(parts[::2])
        finally:
            self._special = plain
        return np.concatenate([x for pair in zip(between, marks, strict=True) for x in pair])

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        return self.table.joined(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec_of(spec: str, special: bool = True) -> BytePairCodec:
    """One codec per process: its tables and the words that it knows serve all tasks there."""
    return BytePairCodec(spec, special)


def read_spec(spec_path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(spec_path or os.path.join(os.environ["TOKENIZER_DIR"], SPEC_NAME), encoding="utf-8") as f:
        return f.read()


def encode_bytes(docs: DataFrame, spec: str, key: str = "doc_id", text: str = "text", special: bool = True) -> DataFrame:
    """One row per text: ``key`` and the ``ids`` of its tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(spec, special)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = codec.encode_all([x or "" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), int_lists(ids)], names=[key, "ids"])

    source = docs.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, ids array<int>")


def int_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int32)))


def decode_bytes(encoded: DataFrame, spec: str, key: str = "doc_id") -> DataFrame:
    """The rows of :func:`encode_bytes` with the ``text`` that their ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(spec)
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = part.column(1)
                ends = np.asarray(ids.offsets)
                flat = np.asarray(ids.values)
                texts = [codec.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(texts, pa.string())], names=[key, "ids", "text"])

    source = encoded.select(key, "ids")
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, ids array<int>, text string")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    spec = read_spec()
    rows = decode_bytes(encode_bytes(table(spark, tables_dir, "documents", "doc_id", "text"), spec), spec)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
