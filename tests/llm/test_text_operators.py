"""Text operators against plain versions on small tables with odd rows."""

import hashlib
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickforge.llm import decontamination, language, licenses, minhash, quality, repeats, sharding
from tests.llm.rows import PLAIN_WORDS, documents, sentence, smallest_reachable, words

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], SCHEMA + ", id int, rank string")


def shingles(text, size):
    found = words(text, PLAIN_WORDS)
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if len(found) >= size else {tuple(found)} if found else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(docs, size, percent).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_sets_compared_in_several_blocks_give_the_same_groups(docs, rows, monkeypatch):
    whole = minhash.near_duplicate_groups(docs, 3, 85).collect()
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 1500)
    assert sorted(minhash.near_duplicate_groups(docs, 3, 85).collect()) == sorted(whole)


@pytest.mark.parametrize("most", [2048, 20])
def test_similar_sets_are_found_behind_a_crowd(docs, rows, monkeypatch, most):
    # Too few neighbours to reach across a region: what they miss, the crowded regions must hold.
    monkeypatch.setattr(minhash, "NEIGHBOURS", 0)
    monkeypatch.setattr(minhash, "BLOCK_SIGNATURES", most)
    test_near_duplicates_match_all_pairs(docs, rows, 3, 85)


def removed(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(data[at : at + length])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    return out


@pytest.mark.parametrize("length", [100, 23])
def test_repeats_match_every_string(docs, rows, length):
    found = {r[0]: tuple(r[1:]) for r in repeats.repeat_digests(docs, length).collect()}
    assert found == removed(rows, length)


def test_repeats_in_parts_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 700)
    data = np.frombuffer(("ab" * 900 + "xyz" * 300 + "ab" * 200).encode(), np.uint8)
    whole = repeats.cover_sample(data, np.array([0, len(data)]), 50)
    parts = [repeats.cover_sample(part, cuts, 50) for _, part, cuts in repeats._parts(data, np.array([0, len(data)]), 50)]
    assert sum((z - a + 1).sum() for a, z, _ in parts) == (whole[1] - whole[0] + 1).sum() == len(data) - 49
    assert set(np.concatenate([r for *_, r in parts])) == set(whole[2])


def test_texts_without_repeats_stay_valid_and_keep_their_columns(docs, rows):
    left = repeats.without_repeats(docs, 30)
    assert left.schema == docs.schema
    by_id = {r.doc_id: r.text for r in left.collect()}
    assert set(by_id) == {i for i, _ in rows} and all((by_id[i] is None) == (t is None) for i, t in rows)


def test_benchmark_words_match_every_window(spark, docs, rows):
    texts = [t for _, t in rows if t and len(words(t)) > 30]
    items = [(1, " ".join(texts[0].split(" ")[5:25])), (2, texts[1].upper()), (3, "one two"), (4, None), (5, "..."), (2, texts[1]), (10, "no such words here")]
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1) if n else ():
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    found = {r.doc_id: (r.n_words, r.hit_words, r.items) for r in decontamination.contaminated_words(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for i, text in rows:
        w, hit, names = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    names |= windows[tuple(w[at : at + n])]
        assert found[i] == (len(w), sorted(hit), sorted(names))


def test_shards_hold_whole_groups_and_gapless_slots(docs, rows):
    found = sharding.shard_by_bytes(docs, 5).collect()
    text = dict(rows)
    by_text, slots, sizes = {}, {}, {}
    for r in found:
        data = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        by_text.setdefault(data, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert len(found) == len(rows) and all(len(x) == 1 for x in by_text.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(sizes) == 5 and max(sizes.values()) < 1.6 * min(sizes.values())


def test_smallest_capacity_matches_trying_each():
    rng = np.random.default_rng(0)
    for _ in range(50):
        sizes, shards = rng.integers(0, 30, rng.integers(1, 12)), int(rng.integers(1, 6))
        best = min(max(sum(sizes[a:z]) for a, z in zip((0, *cuts), (*cuts, len(sizes)))) for k in range(min(shards, len(sizes)))
                   for cuts in combinations(range(1, len(sizes)), k))
        assert sharding.smallest_capacity(sizes, shards) == best
        assert len(sharding.contiguous_shards(sizes, shards)) == len(sizes)


def test_license_phrases_match_a_plain_search(spark, rows):
    notes = ["Released under the MIT License.", "the general public license, General Public License", "Licensed under the old Apache License, Version 2.0",
             "Licensed under CC BY-NC 4.0.", "mit\nlicense mit-license", "general public apache license mit", "License mit"]
    rows = [*rows, *((10_000 + i, t) for i, t in enumerate(notes))]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, licenses.template_pairs(spark)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        w = words(text)
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(w)) if w[at : at + len(phrase.split())] == phrase.split()]
        r, starts = found[i], [p for p, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert found[10_003].labels == "cc-by-nc" and found[10_002].labels == "apache"


def test_license_statements_may_have_a_word_put_in(spark):
    cases = {"Licensed under a CC BY-NC 4.0 license": "cc-by-nc", "Licensed under CC BY-SA": "cc-by-sa", "CC BY, CC BY, CC BY, CC BY": "",
             "licensed under cc by nc by nc": "cc-by-nc", "the GNU Lesser General Public License": "gpl,lgpl", "by nc cc by under cc licensed under": "",
             "Permission is granted, free of charge, to any person obtaining one copy": "mit", "any person obtaining a copy": ""}
    docs = spark.createDataFrame(list(enumerate(cases)), SCHEMA)
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs, licenses.template_pairs(spark)).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases


def test_language_stage_keeps_unlabelled_texts_and_fills_gaps(spark):
    # Made-up texts in two made-up languages.
    texts = [(i, ("kati moka tika " if i % 2 else "schrung eisch ungei ") * 8, "aa" if i % 2 else "bb") for i in range(40)]
    rows = [(i, text, lang if i < 30 else None) for i, text, lang in texts] + [(90, "12 !?", None), (91, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    assert {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {i: lang for i, _, lang in texts}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()} == set(range(40))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = __import__("random").Random(2)
    # Made-up languages: each has syllables of its own beside shared ones.
    own = {"aa": ["ka", "ti", "mo"], "bb": ["schr", "ung", "ei"], "cc": ["ção", "lh", "ões"], "dd": ["eau", "oux", "ç"], "ee": ["ij", "oe", "sch"]}
    make = lambda lang: " ".join("".join(rng.choice(own[lang] + ["an", "re"]) for _ in range(3)) for _ in range(30))
    labelled = [(i, make(lang), lang) for i, lang in enumerate(sorted(own) * 40)]
    model = language.fit_languages(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    new = [(i, make(lang), lang) for i, lang in enumerate(sorted(own) * 10)] + [(900, None, None), (901, "12 !?", None), (902, "", None)]
    found = language.identify(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found if r.lang]) > 0.95
    assert all(r.lang_pred == "und" and r.lang_score == 0 for r in found if r.doc_id >= 900)
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_codewords_keep_their_distance():
    for n in (2, 3, 4, 5, 20):
        code = language.codewords(n).astype(int)
        apart = [(code[a] != code[b]).sum() for a, b in combinations(range(n), 2)]
        assert min(apart) >= (1 if n < 3 else 2)


def test_quality_is_learnt_and_every_text_scored(spark):
    rng = __import__("random").Random(3)
    good = [(i, sentence(rng, 80), 1) for i in range(150)]
    bad = [(1000 + i, " ".join(x + "$$$" for x in sentence(rng, 80).split()), 0) for i in range(150)]
    rows = good + bad
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(found) == len(rows) + 2 and all(0 <= s <= 1 for s in found.values()) and found[5000] == found[5001]
    assert np.mean([(found[i] >= 0.7) == bool(q) for i, _, q in rows if i % 3 == 0]) > 0.95


def test_pairs_of_features_are_learnt():
    x = np.random.default_rng(0).random((4000, 4)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    score = quality.AdditiveModel.fit(x[:3000], y[:3000]).score(x[3000:])
    assert np.mean((score > 0.5) == y[3000:]) > 0.9


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    assert minhash.near_duplicate_groups(none).count() == 0
    assert repeats.repeat_digests(none).count() == 0
    assert decontamination.contaminated_words(none, items).count() == 0
    assert sharding.shard_by_bytes(none).count() == 0
    assert licenses.scan_licenses(none, licenses.template_pairs(spark)).count() == 0
    assert language.identify(none, language.fit_languages(none.selectExpr("*", "'' as lang"))).count() == 0
    assert quality.score_quality(none, quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
