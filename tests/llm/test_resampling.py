"""Draws by likeness to a target against the same sums in plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

from pyspark.sql import functions as F

from versus.llm import resampling

LOWER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, pairwise(words))]]


def plain_sample(rows, target):
    found = [(i, *features(t)) for i, t in rows]
    corpus, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in corpus}
    scored = []
    for i, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        scored.append((words, i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: n for n, r in enumerate(able[: len(able) * 25 // 100], 1)}
    return sorted((*r[1:], ranks.get(r[1])) for r in scored)


def test_draws_equal_a_plain_computation(documents, odd_texts, monkeypatch):
    rng = random.Random(7)
    vocabulary = ["sea", "House", "garden,", "été", "x-ray", "12", "日本"]
    rows = list(enumerate(odd_texts + [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(400)]))
    target = documents([(i, "the sea, the garden and the x-ray") for i in range(5)] + [(9, None)])
    expected = plain_sample(rows, [r["text"] for r in target.collect()])
    assert sum(r[-1] is not None for r in expected) > 50
    for block in (resampling.BLOCK, 16):
        monkeypatch.setattr(resampling, "BLOCK", block)
        assert len(b"".join(bytes(8 * len(f)) for f in resampling._features(rows[-1][1].encode(), 2, 10))) == 8 * len(features(rows[-1][1])[1])
        assert sorted(tuple(r) for r in resampling.sample_like(documents(rows), target).collect()) == expected


def test_repeated_rows_and_missing_ids_are_drawn_one_by_one(documents):
    text = "words " * 30
    for ids in ([3] * 40, [None] * 40):
        found = resampling.sample_like(documents([(i, text) for i in ids]), documents([])).collect()
        assert len(found) == 40 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 11))
    assert resampling.sample_like(documents([]), documents([])).count() == 0


def test_selection_finds_every_position(spark):
    rng = random.Random(8)
    values = [rng.randrange(-20, 20) for _ in range(97)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    for n in range(0, 97, 12):
        value, earlier = resampling.nth_smallest(rows, F.col("v"), n)
        assert value == sorted(values)[n] and sum(v < value for v in values) + earlier == n
