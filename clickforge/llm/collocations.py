"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted by length, one pass over the corpus each. A phrase can only
be frequent if the phrases it begins and ends with are, so each pass leaves out
the places that the one before it ruled out. A bitmap of fixed size tells them;
it may let others pass, which costs work and changes no count.

Inside a task :class:`PhraseTrie` counts phrases in hash containers below a
shallow trie of word numbers. When it grows too large, its largest subtrees leave
as sorted runs. Spark then adds up the runs, parted by whole phrase, since one
frequent first word would make a large part.

Words are lower-cased in A-Z. Texts without a language count as ``und``. Null and
empty texts hold no phrase, repeated rows count each, and other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.llm.bytetext import SubstringHashes, mix, text_blocks, word_bounds
from clickforge.llm.tables import table, written

LONGEST_PHRASE = 4
LEAST_COUNT = 30
#: A phrase is part of a longer one if that has this many percent of its occurrences.
PART_PERCENT = 80
REPORTED = 2000
ROWS_AT_ONCE = 1 << 17
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), [*b" \t"])

WORD_BITS = 21
_WORD = (1 << WORD_BITS) - 1
FILTER_BITS = 26
_PAGE_BITS = 15  # of one row of Spark's bitmap functions


def _hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    return SubstringHashes(data).between(offsets[:-1], offsets[1:])


def _hash_phrases(language: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    out = language
    for word in words:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + word)
    return out


class PhraseFilter:
    """A bitmap of phrases of one length; other phrases rarely pass."""

    def __init__(self, phrases: DataFrame, words: int):
        """``phrases``: columns ``lang`` and ``phrase``. The bitmap's 8 MB are all that reaches the driver."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = _hash_words(pc.list_flatten(pc.split_pattern(batch.column(1), " ")))
                hashes = _hash_phrases(_hash_words(batch.column(0)), [parts[i::words] for i in range(words)])
                yield pa.RecordBatch.from_arrays([pa.array((hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64) + 1)], names=["slot"])

        pages = (phrases.select("lang", "phrase").mapInArrow(run, "slot long").groupBy(F.bitmap_bucket_number("slot").alias("page"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
        self.words = words
        self.bits = np.zeros((1 << FILTER_BITS - _PAGE_BITS, 1 << _PAGE_BITS - 3), np.uint8)
        for page in pages:
            self.bits[page.page - 1] = np.frombuffer(page.bits, np.uint8)

    def has(self, language: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Whether the phrase that starts at each word passes; the last words start none."""
        count = max(0, len(words) - self.words + 1)
        slots = _hash_phrases(language, [words[i : i + count] for i in range(self.words)]) >> np.uint64(64 - FILTER_BITS)
        return self.bits.reshape(-1)[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1


class PhraseTrie:
    """Counts phrases of word numbers in bounded memory.

    A trie leads from a phrase's head to a container, a hash table from the rest of
    the phrase to its count. A container that grows too large bursts into one for
    each next word.
    """

    def __init__(self, burst_at: int = 1 << 12, full_at: int = 1 << 19):
        self.burst_at, self.full_at, self.size = burst_at, full_at, 0
        self.containers: dict[int, Counter] = {}
        self.branches: dict[int, dict[int, Counter]] = {}

    def add(self, heads: np.ndarray, rests: np.ndarray, rest_words: int) -> None:
        """Count phrases; ``rests`` pack ``rest_words`` word numbers each."""
        order = np.argsort(heads, kind="stable")
        heads, rests = heads[order], rests[order].tolist()
        cuts = np.flatnonzero(np.diff(heads, prepend=-1, append=-1)).tolist()
        shift = WORD_BITS * (rest_words - 1)
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            head, phrases = int(heads[start]), rests[start:stop]
            branch = self.branches.get(head)
            if branch is None:
                container = self.containers.get(head)
                if container is None:
                    container = self.containers[head] = Counter()
                self.size -= len(container)
                container.update(phrases)
                self.size += len(container)
                if len(container) > self.burst_at and shift:
                    branch = self.branches[head] = {}
                    for rest, count in self.containers.pop(head).items():
                        branch.setdefault(rest >> shift, Counter())[rest] = count
            else:
                for rest in phrases:
                    container = branch.setdefault(rest >> shift, Counter())
                    self.size += rest not in container
                    container[rest] += 1

    def spill(self, keep: int) -> Iterator[tuple[int, Counter]]:
        """Take out the largest subtrees until at most ``keep`` phrases are left, each as its head and counts."""
        sizes = [(len(c), head) for head, c in self.containers.items()]
        sizes += [(sum(map(len, b.values())), head) for head, b in self.branches.items()]
        for size, head in sorted(sizes, reverse=True):
            if self.size <= keep:
                return
            self.size -= size
            parts = self.branches.pop(head).values() if head in self.branches else [self.containers.pop(head)]
            yield from ((head, part) for part in parts)


class PhraseCounter:
    """Turns texts into word numbers, counts their phrases of one length and gives them back as rows."""

    def __init__(self, words: int, wanted: PhraseFilter | None, trie: PhraseTrie | None = None):
        self.words, self.wanted, self.trie = words, wanted, trie or PhraseTrie()
        self.numbers: dict[bytes, int] = {}
        self.languages: list[str] = []

    def add(self, language: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        if language not in self.languages:
            self.languages.append(language)
        lang = self.languages.index(language)
        lang_hash = _hash_words(pa.array([language]))
        for _, data, offsets in text_blocks(texts):
            data = _LOWER[data]
            starts, ends, firsts = word_bounds(data, offsets, _IN_WORD)
            if not len(starts):
                continue
            letters = data[_IN_WORD[data]]
            bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
            words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
            number = np.array([self.numbers.setdefault(x, len(self.numbers)) for x in words.dictionary.cast(pa.binary()).to_pylist()])
            number, at = number[words.indices.to_numpy()], np.arange(max(0, len(starts) - self.words + 1))
            if self.words > 1:
                pieces = np.cumsum(_ENDS_PIECE[data])[starts] + np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) * (len(data) + 1)
                joined = pieces[at] == pieces[at + self.words - 1]
                likely = self.wanted.has(lang_hash, _hash_words(words.dictionary)[words.indices.to_numpy()])
                at = at[joined & likely[at] & likely[at + 1]]
            split = min(1, self.words - 1)  # single words hang directly below their language
            heads = lang << WORD_BITS | number[at] if split else np.full(len(at), lang)
            rests = np.zeros(len(at), np.int64)
            for i in range(split, self.words):
                rests = rests << WORD_BITS | number[at + i]
            self.trie.add(heads, rests, self.words - split)
            if len(self.numbers) > _WORD // 2:
                yield from self.rows(0)
                self.numbers.clear()
            elif self.trie.size > self.trie.full_at:
                yield from self.rows(self.trie.full_at // 2)

    def rows(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Sorted runs of ``lang``, ``phrase`` and ``n``, until at most ``keep`` phrases are left."""
        spelled = np.array([*self.numbers, b""], dtype=object)
        heads, rests, counts, waiting = [], [], [], 0

        def run() -> pa.RecordBatch:
            size = [len(x) for x in rests]
            head = np.repeat(np.array(heads, np.int64), size)
            rest, n = np.concatenate(rests), np.concatenate(counts)
            split = min(1, self.words - 1)
            numbers = [head & _WORD] * split + [rest >> WORD_BITS * i & _WORD for i in reversed(range(self.words - split))]
            phrase = pc.binary_join_element_wise(*(pa.array(spelled[x], pa.binary()) for x in numbers), b" ")
            lang = pa.array(self.languages).take(pa.array(head >> WORD_BITS * split))
            batch = pa.RecordBatch.from_arrays([lang, phrase.cast(pa.string()), pa.array(n)], names=["lang", "phrase", "n"])
            return batch.sort_by([("lang", "ascending"), ("phrase", "ascending")])

        for head, part in self.trie.spill(keep):
            heads.append(head)
            rests.append(np.fromiter(part.keys(), np.int64, len(part)))
            counts.append(np.fromiter(part.values(), np.int64, len(part)))
            waiting += len(part)
            if waiting >= ROWS_AT_ONCE:
                yield run()
                heads, rests, counts, waiting = [], [], [], 0
        if heads:
            yield run()


def phrase_counts(docs: DataFrame, words: int, wanted: PhraseFilter | None = None, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for phrases of so many words, of which ``wanted`` lets both shorter ones pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(words, wanted)
        for batch in batches:
            for language in pc.unique(batch.column(0)).to_pylist():
                yield from counter.add(language, batch.column(1).filter(pc.equal(batch.column(0), language)))
        yield from counter.rows()

    parts = docs.select(F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"), text).mapInArrow(run, "lang string, phrase string, n long")
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, with
    their number of words ``size``; and each language's number of words ``total``."""
    singles = written(phrase_counts(docs, 1))
    totals = singles.groupBy("lang").agg(F.sum("n").alias("total"))
    found = [singles.where(F.col("n") >= least)]
    for words in range(2, longest + 1):
        wanted = PhraseFilter(found[-1], words - 1)
        found.append(written(phrase_counts(docs, words, wanted).where(F.col("n") >= least)))
    frequent = found[0].withColumn("size", F.lit(1))
    for words, phrases in enumerate(found[1:], 2):
        frequent = frequent.unionByName(phrases.withColumn("size", F.lit(words)))
    return frequent, totals


def _parts(phrases: DataFrame, spans: str) -> DataFrame:
    """One row for each of the ``spans`` (first word from 1, number of words) of every phrase."""
    words = phrases.withColumn("words", F.split("phrase", " "))
    return words.withColumn("span", F.explode(F.expr(spans)))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE, part_percent: int = PART_PERCENT) -> DataFrame:
    """Scored phrases of two words and more that aren't mostly part of a longer one.

    A phrase with count ``a`` is cut in two, whose counts are ``l`` and ``r``. The cut
    with the lowest score floor(2000000 * a / (l + r)) counts, the first of equal ones.
    """
    frequent, totals = frequent_phrases(docs, least, longest)
    phrases = frequent.where("size > 1").withColumnRenamed("n", "a")

    cuts = _parts(phrases, "sequence(1, size - 1)")
    cuts = cuts.select("lang", "phrase", "a", F.col("span").alias("k"), F.array_join(F.slice("words", 1, F.col("span")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("span") + 1, F.col("size") - F.col("span")), " ").alias("rest"))
    known = frequent.select("lang", "phrase", "n")
    cuts = (cuts.join(known.withColumnsRenamed({"phrase": "first", "n": "l"}), ["lang", "first"])
            .join(known.withColumnsRenamed({"phrase": "rest", "n": "r"}), ["lang", "rest"]))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> struct(i as first, m as words))))"
    longer = (_parts(phrases.where("size > 2"), inner)
              .groupBy("lang", F.array_join(F.slice("words", F.col("span.first"), F.col("span.words")), " ").alias("phrase"))
              .agg(F.max("a").alias("longer")))
    is_part = F.expr(f"cast(100 as decimal(20, 0)) * longer >= cast({part_percent} as decimal(20, 0)) * a")
    return (scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~is_part)
            .join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def leading_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's first 2000 collocations of the documents."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations(table(spark, tables_dir, "documents", "lang", "text"))
    return (found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= REPORTED)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
