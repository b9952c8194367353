"""SentencePiece encoding, embedding near-duplicates, preference chats and the whole pipeline."""

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

import corpus_pipeline
from clickforge.llm import chat, components, embeddings, pieces
from tests.llm.rows import ODD_TEXTS, documents, sentence, smallest_reachable


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(pieces.read_model())


def odd_strings(count=2000):
    rng = random.Random(1)
    parts = ["a", "b", " ", " ", "▁", "\n", "é", "the", "🙂", "<s>", ".", "</s>", "\0", "\t", "ing", "ﬁ", "①", "　"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 10))) for _ in range(count)]


def test_ids_match_the_library(codec):
    texts = odd_strings() + [t or "" for t in ODD_TEXTS]
    assert [x.tolist() for x in codec.encode_all(texts)] == codec.processor.encode(texts)


def test_spans_tile_the_text_and_match_the_library(codec):
    for text in odd_strings(500):
        ids = codec.encode(text)
        starts, ends = codec.spans(text, ids)
        assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()
        if (codec.lengths[ids] > 1).all():
            found = codec.processor.encode(text, return_type="proto").pieces
            assert list(zip(starts, ends)) == [(p.begin, p.end) for p in found]


@pytest.mark.parametrize("squeeze", [True, False])
@pytest.mark.parametrize("dummy", [True, False])
def test_character_map_matches_the_library(squeeze, dummy):
    proto = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    spec = proto.normalizer_spec
    spec.remove_extra_whitespaces, spec.add_dummy_prefix, spec.escape_whitespaces = squeeze, dummy, True
    theirs, own = SentencePieceNormalizer(model_proto=proto.SerializeToString()), pieces.Normalizer(spec)
    for text in odd_strings(800):
        normal, origin = own.normalize(text)
        assert normal == theirs.normalize(text).encode()
        assert len(origin) == len(normal) + 1 and (np.diff(origin) >= 0).all()


def test_encoded_rows(spark, codec):
    rows = documents(texts=10)
    found = {r.doc_id: r for r in pieces.encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), pieces.read_model()).collect()}
    for i, text in rows:
        assert found[i].ids == codec.processor.encode(text or "", add_bos=True, add_eos=True)
        assert len(found[i].starts) == len(found[i].ends) == len(found[i].ids)


def test_encoded_documents(spark, codec, tmp_path):
    rows = documents(texts=10) + [(-1, None), (-1, None)]
    columns = "doc_id long, text string, ids int, n_tokens string"
    spark.createDataFrame([(*row, 1, "x") for row in rows], columns).write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/none/documents.parquet")
    expected = []
    for i, text in rows:
        ids = codec.processor.encode(text or "", add_bos=True, add_eos=True)
        # Pieces follow each other without gaps, so an end is as far as the bytes of all pieces so far; the mark in front has none.
        sizes = [1 if codec.processor.is_byte(x) else len(codec.processor.id_to_piece(x).replace("▁", " ").encode()) for x in ids[1:-1]]
        ends = [0, *(max(0, sum(sizes[: n + 1]) - 1) for n in range(len(sizes)))]
        spans = list(zip([0, *ends], [*ends, ends[-1]], strict=True))
        digests = (np.array(ids, "<u4").tobytes(), codec.processor.decode(ids).encode(), np.array(spans, "<u4").tobytes())
        expected.append((i, len(ids), *(hashlib.sha256(x).hexdigest() for x in digests)))
    assert sorted(map(tuple, pieces.encode_documents(spark, f"{tmp_path}/some").collect())) == sorted(expected)
    assert pieces.encode_documents(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("block", [1500, 12])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = [(c + rng.normal(size=16) * 0.2).tolist() for c in centres for _ in range(4)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[4]], None, [], [0.0] * 16, [float("nan")] * 16, [None, *vectors[0][1:]], vectors[0][:15]]
    rows = [(7 * i, x) for i, x in enumerate(vectors)]
    good = {i: np.array(x) for i, x in rows if x and None not in x and np.isfinite(x).all() and any(x)}
    near = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    links = [(a, b) for a in good for b in good if a != b and near(good[a], good[b])]
    expected = smallest_reachable([i for i, _ in rows], links)
    found = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.9 * len(links)
    assert all(r.n_links <= sum(a == i for a, _ in links) for i, r in found.items())
    assert np.mean([found[i].component_id == expected[i] for i in expected]) > 0.9


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(900, i) for i in range(200, 260)] + [(5, 5), (8, 7), (8, 7)]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links]
    expected = smallest_reachable({x for p in links for x in p} - {5}, [p for p in links if p[0] != p[1]])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_preference_chats(spark):
    # Made-up chat turns.
    rows = [(1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello"), (1, True, 2, "user", "Bye"), (1, True, 3, "assistant", "Good bye"),
            (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "Hello"), (1, False, 2, "user", "Bye"), (1, False, 3, "assistant", "No"),
            (2, True, 0, "user", "Same"), (2, False, 0, "user", "Same"), (3, True, 0, None, None), (4, False, 0, "assistant", "Alone")]
    found = {r.pair_id: r for r in chat.format_preferences(spark.createDataFrame(rows, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    first = found[1]
    assert first.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nBye<|end|>\n" and first.prompt_turns == 3
    assert (first.chosen, first.rejected) == ("<|assistant|>\nGood bye<|end|>\n", "<|assistant|>\nNo<|end|>\n")
    for r in found.values():
        for text, mask in ((r.chosen, r.chosen_mask), (r.rejected, r.rejected_mask)):
            assert sum(m.length for m in mask) == len(text)
    at, learnt = 0, ""
    for m in first.chosen_mask:
        learnt += first.chosen[at : at + m.length] if m.learn else ""
        at += m.length
    assert learnt == "Good bye<|end|>\n"
    assert (found[2].prompt, found[2].chosen, found[2].rejected) == ("", "<|user|>\nSame<|end|>\n", "<|user|>\nSame<|end|>\n")
    assert found[3].rejected == found[4].chosen == ""


def test_pipeline_drops_copies_leaks_and_noise_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(6)
    texts = {i: sentence(rng, 150, 100_000) for i in range(40)}
    passage = sentence(rng, 30, 100_000)
    texts[40] = texts[3] + " more"
    texts[41] = texts[5]
    texts[42] = f"{sentence(rng, 50, 100_000)} {passage}"
    texts[43], texts[44] = None, "123 ..."
    rows = [(i, t, "en" if i < 43 else None, "made", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(40))
