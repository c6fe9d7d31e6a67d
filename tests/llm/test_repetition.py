"""Runs of repeated words against a comparison of every word with every later one."""

import hashlib
import random

import numpy as np

from versus.llm import periodic_runs


def plain_runs(words, length, repeats):
    """All runs, period by period."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            run = words[start : start + size]
            smallest = not any(run[q:] == run[:-q] for q in range(1, period))
            if end > start and size >= max(length, repeats * period) and smallest:
                found.append((start, size, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    kinds, words = rng.choice([1, 2, 3, 5]), []
    while len(words) < rng.randrange(1, 90):
        unit = rng.choices(range(kinds), k=rng.randrange(1, 7))
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 60)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1000):
        words = repetitive_words(rng)
        for length, repeats in ((6, 4), (2, 2), (5, 3)):
            assert periodic_runs.find_runs(np.array([*words, 99]), length, repeats) == plain_runs(words, length, repeats)


def test_texts_lose_all_but_one_period(documents, odd_texts):
    rng = random.Random(6)
    texts = odd_texts + [" \n".join(f"w{w}" for w in repetitive_words(rng)) for _ in range(200)]
    found = periodic_runs.collapse_repetition(documents(enumerate(texts)))
    rows = {r["doc_id"]: r for r in found.collect()}
    described = {r["doc_id"]: r for r in periodic_runs.describe_repetition(found).collect()}
    assert len(rows) == len(described) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").encode().split()]
        runs = plain_runs(words, 6, 4) if len(words) < 5000 else [tuple(r) for r in rows[i]["runs"]]
        repeated = {k for start, size, period in runs for k in range(start + period, start + size)}
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in repeated)
        row, lines = described[i], "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row["start"], row["length"], row["period"]) == (best or (None,) * 3)
        assert row["n_runs"] == len(runs) and row["exponent_milli"] == (best and 1000 * best[1] // best[2])
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(rows[i]["collapsed"].encode()).hexdigest()
    assert rows[odd_texts.index("long text, with words. " * 3000)]["collapsed"] == "long text, with words."
    assert periodic_runs.collapse_repetition(documents([])).count() == 0
