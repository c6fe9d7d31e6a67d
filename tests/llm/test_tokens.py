"""Token operators against the tokenizer library, text scores against a direct count, and the pipeline."""

import math
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from versus.llm import packing, suffix_tree, token_counts, token_store
from versus.llm.tokens import read_definition
from versus.session import scratch_path


@pytest.fixture(scope="module")
def words(tokenizers):
    return read_definition(os.path.join(tokenizers, "word_bpe_49k.json"))


def expected(definition, texts, end):
    tokenizer = Tokenizer.from_str(definition)
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for i, t in enumerate(texts)}


def test_token_counts_equal_the_library(documents, odd_texts, tokenizers):
    definition = read_definition(os.path.join(tokenizers, "byte_bpe_50k.json"))
    found = {r["doc_id"]: r for r in token_counts.count_tokens(documents(enumerate(odd_texts)), definition).collect()}
    for i, ids in expected(definition, odd_texts, 0).items():
        assert found[i]["n_tokens"] == len(ids) - 1 and found[i]["n_bytes"] == len((odd_texts[i] or "").encode())
        assert found[i]["over_limit"] == (len(ids) - 1 > 1024)


def test_chunks_resynchronise(tokenizers, odd_texts):
    rng = random.Random(1)
    counter = token_counts.TokenCounter(read_definition(os.path.join(tokenizers, "byte_bpe_50k.json")), chunk=200, overlap=70)
    parts = ["  ", "\n", "the ", "a" * 90, "<|endoftext|>", "é", "1234", "'s", "日本", " x", "!?"]
    for text in ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(150)] + [t for t in odd_texts if t]:
        assert counter.count_chunked(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(2)
    for top in (1, 2, 60, 5000):
        for n in (0, 1, 255, 256, 257, 1500):
            values = np.cumsum(rng.integers(0, top, n))
            coded = token_store.EliasFano.encode(values)
            assert coded.decode(n).tolist() == values.tolist()
            assert all(coded.select(i) == values[i] for i in range(0, n, 37))


def test_store_round_trip(spark, documents, odd_texts, words):
    path = scratch_path(spark, "store")
    token_store.write_token_store(documents(enumerate(odd_texts)), words, 2, path)
    found = sorted(token_store.read_token_store(spark, path).collect())
    ids, start = expected(words, odd_texts, 2), 0
    for row, i in zip(found, range(len(odd_texts)), strict=True):
        assert tuple(row) == (i, start, len(ids[i]), crc32(ids[i].tobytes()))
        start += len(ids[i])
    wanted = spark.createDataFrame([(i,) for i in (0, 4, 5, 11, 11, 999)], "doc_id long")
    some = {r["doc_id"]: r["ids"] for r in token_store.read_documents(spark, path, wanted).collect()}
    assert some == {i: ids[i].tolist() for i in (0, 4, 5, 11)}


def test_packing_places_every_piece_once(documents, odd_texts, words):
    texts = odd_texts + [f"text {'of many words ' * (i % 90)}" for i in range(300)]
    found = packing.pack_documents(documents(enumerate(texts)), words, 0, 256).collect()
    ids, sequences = expected(words, texts, 0), {}
    assert sum(r["length"] for r in found) == sum(map(len, ids.values()))
    for r in found:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 256 * r["piece"] and len(part) == r["length"] <= 256 and r["ids_crc32"] == crc32(part.tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids.values())) / 256 + 2
    assert packing.pack_documents(documents([]), words).count() == 0


def test_plans_are_close_to_the_bound():
    rng = random.Random(3)
    for _ in range(20):
        histogram = Counter(min(512, int(rng.paretovariate(0.7) * rng.randrange(1, 60))) for _ in range(2000))
        plan = packing.plan_packing(histogram, 512, groups=rng.choice([8, 64, 512]))
        used = Counter()
        for copies, lengths in plan:
            assert sum(lengths) <= 512
            used.update({k: copies * n for k, n in Counter(lengths).items()})
        assert used == histogram
        assert sum(c for c, _ in plan) <= 1.05 * sum(k * n for k, n in histogram.items()) / 512 + 2


def test_scores_equal_a_direct_count_and_sum_to_one(documents, odd_texts):
    rng = random.Random(4)
    texts = odd_texts + [" ".join(rng.choices(["the", "House", "garden,", "é", "sea"], k=rng.randrange(40))) for _ in range(200)]
    training = texts[::2]
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    counts = Counter(w for t in training for w in tokens(t))
    total, floor = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    for frequent in (0, 1 << 19):
        rows = suffix_tree.score_texts(documents(enumerate(texts)), documents(enumerate(training)), frequent_words=frequent).collect()
        for r in rows:
            own = tokens(texts[r["doc_id"]])
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
            assert math.isclose(r["base_score"], sum(math.log10(counts[w] + 1) - floor for w in own), rel_tol=1e-9)
            assert r["score"] < 0
    tree = suffix_tree.learn_suffix_tree(documents(enumerate(training)))
    depth = suffix_tree.DEPTH
    contexts = (tree.contexts & ((1 << 8 * depth) - 1)) << 8 * (depth - (tree.contexts >> 8 * depth))
    assert len(contexts) > 1 and np.allclose((10 ** tree.predict((contexts[:, None] << 8 | np.arange(256)).ravel())).reshape(-1, 256).sum(axis=1), 1)
    assert suffix_tree.score_texts(documents([]), documents([])).count() == 0


def test_tree_scores_equal_a_walk_from_byte_to_byte(documents, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["the", "House", "a", "garden,", "é", "sea"], k=rng.randrange(40))) for _ in range(300)]
    tree = suffix_tree.learn_suffix_tree(documents(enumerate(texts)))
    top = 8 * suffix_tree.DEPTH
    kept = {(int(c >> top), int(c & ((1 << top) - 1))): u for c, u in zip(tree.contexts, tree.unseen)}
    nexts = {(int(c >> top + 8), int(c & ((1 << top + 8) - 1))): p for c, p in zip(tree.nexts, tree.log10)}
    words = [t.encode().lower().split() for t in texts[:50]]
    expected = []
    for text in words:
        stream, total = b"\n" * suffix_tree.DEPTH + b" ".join(text) + b"\n", 0.0
        for i in range(suffix_tree.DEPTH, len(stream)):
            context, found = 0, -math.log10(256)
            for k in range(suffix_tree.DEPTH + 1):
                context = context << 8 | stream[i - k] if k else 0
                if (k, context) not in kept:
                    break
                found = nexts.get((k, context << 8 | stream[i]), found + kept[k, context])
            total += found
        expected.append(total)
    assert len(kept) > 10 and np.allclose(tree.score(words), expected)
    monkeypatch.setattr(suffix_tree, "PIECE_WORDS", 3)
    monkeypatch.setattr(suffix_tree, "PIECES", 8)
    assert np.allclose(tree.score(words), expected)


def test_rare_contexts_stay_however_large_the_corpus(documents):
    texts = ["jinx"] * 20 + ["the sea and the garden " * 20] * 2000
    tree = suffix_tree.learn_suffix_tree(documents(enumerate(texts)))
    assert tree.score([[b"jinx"]])[0] > -3


def test_rows_that_share_an_id_are_scored_apart(documents):
    texts = ["sea garden", "house", "sea unknown"]
    for ids in ([0, 1, 2], [7, 7, 7], [None] * 3):
        found = {}
        for frequent in (0, 1 << 19):
            rows = suffix_tree.score_texts(documents(zip(ids, texts)), documents(enumerate(texts[:2])), frequent_words=frequent).collect()
            found[frequent] = sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 9)) for r in rows)
        assert found[0] == found[1 << 19] and [r[:2] for r in found[0]] == [(2, 2), (3, 2), (3, 3)]


def test_pipeline_keeps_clean_documents(spark, sf):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf)
        assert kept.columns == docs.columns and 0.8 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf)
    assert packed.select("doc_id").distinct().count() == docs.count()
