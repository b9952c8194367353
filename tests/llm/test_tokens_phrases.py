"""Byte-pair encoding, token alignment and phrase mining against the tokenizers' own libraries and plain versions."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickforge.llm import byte_pairs, collocations, token_alignment
from clickforge.llm.byte_pairs import BytePairCodec, byte_letters, read_spec
from clickforge.llm.tables import likely_in
from tests.llm.rows import LOWER, documents

BITS = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "é", "漢", "ß", "²", "1", "23", "!", "...", " the", "aaaa", "\U00012345", "\0",
        "\x1c", "\x85", "\xa0", "<|endoftext|>", "<|endof", "▁", "<0x41>", "<s>"]
# Columns of other names that the operators use inside.
EXTRA = "doc_id long, text string, ids int, pair string, row long, words int, phrase string, lang string"


def odd_texts(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choice(BITS) for _ in range(draw.randrange(15))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    return [x for _, x in documents(5, 20)] + odd_texts(1, 60) + ["a" * 5000, " " * 700, "ab" * 900, "the the " * 400]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, x, i, "x", 7, i, "y", ["en", "de", None][i % 3]) for i, x in enumerate(texts)]
    spark.createDataFrame(rows, EXTRA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], EXTRA).write.parquet(f"{path}/documents.parquet")
    return path


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.mark.parametrize("special", [True, False])
def test_byte_pairs_match_the_library(special):
    codec, library = BytePairCodec(read_spec(), special), Tokenizer.from_str(read_spec())
    library.encode_special_tokens = not special
    # Every token's own text, alone and twice, and random mixtures.
    visible = {letter: b for b, letter in enumerate(byte_letters())}
    tokens = [bytes(map(visible.get, t)).decode("utf-8", "ignore") for t in list(library.get_vocab())[::25] if all(c in visible for c in t)]
    found = tokens + [t + t for t in tokens] + odd_texts(2, 3000)
    ids = codec.encode_all(found)
    assert [x.tolist() for x in ids] == [e.ids for e in library.encode_batch(found, add_special_tokens=False)]
    assert [codec.decode(x) for x in ids] == found


def test_encoded_documents(spark, folder, texts):
    library = Tokenizer.from_str(read_spec())
    expected = {}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    found = byte_pairs.encode_documents(spark, folder)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def plain_alignment(texts):
    """Groups, links and their counts, from every pair of tokens of every text."""
    library, spec = Tokenizer.from_str(read_spec()), read_spec()
    library.encode_special_tokens = True
    table = BytePairCodec(spec, special=False).table
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = [(i, table.joined(np.array([i]))) for i in library.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            spans.append([(i, end - len(x), end) for (i, x), end in zip(side, ends, strict=True)])
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans)
                          for low, high in zip([0, *cuts], cuts))
        links = Counter((i, j) for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f))
        counts.update(links.keys())
        found.append((len(a), len(b), len(cuts), links, sha(groups) if a else ""))
    most = Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(a, b, cuts, links.total(), sum(n for p, n in links.items() if counts[p] == most[p[0]]),
             sum(n * counts[p] for p, n in links.items()), digest) for a, b, cuts, links, digest in found]


@pytest.mark.parametrize("usual", [token_alignment.USUAL_PAIRS, 50])
def test_aligned_documents_match_every_pair_of_tokens(spark, tmp_path, monkeypatch, usual):
    monkeypatch.setattr(token_alignment, "USUAL_PAIRS", usual)
    texts = [None, "", *odd_texts(3, 80), *odd_texts(3, 5), *[x for _, x in documents(6, 5)]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in token_alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(len(texts))] == plain_alignment(texts)


def plain_collocations(rows, least, longest, percent):
    f, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    found = set()
    for (lang, p), a in frequent.items():
        if any(100 * b >= percent * a and k[0] == lang and len(k[1]) > len(p) and any(k[1][i : i + len(p)] == p for i in range(len(k[1])))
               for k, b in frequent.items()):
            continue
        score, k = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
        found.add((lang, " ".join(p), a, f[lang, p[:k]], f[lang, p[k:]], totals[lang], score))
    return found


def made_up_sentences(seed, count):
    draw = random.Random(seed)
    words = ["New", "york", "new", "é", "of", "the", "x.y", "a\0b", "end", "\x1f"]
    return [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(draw.randrange(40))))
            for _ in range(count)]


def test_collocations_match_a_plain_count(spark):
    rows = [*made_up_sentences(1, 120), ("en", None), ("en", ""), (None, "new york " * 500)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    found = {tuple(r) for r in collocations.collocations(docs, least=4).collect()}
    assert found == plain_collocations(rows, 4, 4, 80) and len(found) > 20


def test_a_small_trie_bursts_and_spills_and_counts_the_same(spark, monkeypatch):
    small = collocations.PhraseTrie
    monkeypatch.setattr(collocations, "PhraseTrie", lambda: small(burst_at=2, full_at=30))
    rows = made_up_sentences(2, 60)
    docs = spark.createDataFrame(rows, "lang string, text string")
    every = collocations.PhraseFilter(docs.limit(0).selectExpr("lang", "text as phrase"), 2)
    every.bits[:] = 255
    counter, expected = collocations.PhraseCounter(3, every), Counter()
    found: Counter = Counter()
    runs = 0
    for lang, text in rows:
        for batch in counter.add(lang or "und", collocations.pa.array([text])):
            runs += 1
            found.update({(r["lang"], r["phrase"]): r["n"] for r in batch.to_pylist()})
        for piece in re.split("[.,;:!?\n\v\f\r]", text.translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            expected.update((lang or "und", " ".join(words[i : i + 3])) for i in range(len(words) - 2))
    for batch in counter.rows():
        for r in batch.to_pylist():
            found[r["lang"], r["phrase"]] += r["n"]
    assert found == expected and runs > 1


def test_empty_tables(spark, empty_folder):
    for job in (byte_pairs.encode_documents, token_alignment.aligned_documents, collocations.leading_collocations):
        assert job(spark, empty_folder).collect() == []


def test_bitmap_keeps_all_wanted_rows(spark):
    rows, wanted = spark.range(20000), spark.range(0, 20000, 100)
    kept = {r.id for r in likely_in(rows, wanted, "id").collect()}
    assert kept >= set(range(0, 20000, 100)) and len(kept) < 400
    assert likely_in(rows, wanted.limit(0), "id").count() == 0
