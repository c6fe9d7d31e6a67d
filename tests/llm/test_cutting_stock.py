"""Packing without padding: every id once, sequences full, plans near the fewest sequences."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from versus.llm import cutting_stock
from versus.llm.tokens import read_definition


@pytest.fixture(scope="module")
def words(tokenizers):
    return read_definition(os.path.join(tokenizers, "word_bpe_49k.json"))


@pytest.mark.parametrize("kind", ["mixed", "over half"])
def test_every_id_has_one_place_and_none_is_padding(documents, odd_texts, words, kind):
    texts = odd_texts + [f"text {'of many words ' * (i % 90)}" for i in range(300)] if kind == "mixed" else ["sea " * 150] * 40
    found = cutting_stock.pack_tightly(documents(enumerate(texts)), words, 2, 256).collect()
    tokenizer, sequences, pieces = Tokenizer.from_str(words), {}, {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids, end = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == end and r["doc_tokens"] == len(ids)
            end += r["length"]
            assert r["ids_crc32"] == crc32(ids[r["start"] : end].tobytes())
        assert end == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    if kind == "mixed":
        short = [p for p in pieces.values() if p[0]["doc_tokens"] <= 256]
        assert sum(len(p) > 1 for p in short) < 0.1 * len(short)


def test_an_empty_table_has_no_sequences(documents, words):
    assert cutting_stock.pack_tightly(documents([]), words).count() == 0


def test_plans_hold_every_length_and_are_close_to_the_bound():
    rng = random.Random(9)
    for rows in (1, 20, 500, 20_000):
        histogram = Counter(min(512, 8 + int(rng.lognormvariate(4, 1))) for _ in range(rows))
        layouts, used = cutting_stock.plan_layouts(histogram, 512), Counter()
        for copies, lengths in layouts:
            assert sum(length * n for length, n in lengths.items()) <= 512
            used.update({length: copies * n for length, n in lengths.items()})
        assert used == histogram
        assert sum(copies for copies, _ in layouts) <= 1.04 * sum(length * n for length, n in histogram.items()) / 512 + 3


def test_patterns_reach_the_optimum():
    # 7+3 ten times, 5+5 five times and 3+3+3 three times leave one 3 of twenty.
    chosen = cutting_stock.choose_patterns([7, 5, 3], [10, 10, 20], 10)
    assert sum(times for times, _ in chosen) == 18
    assert sum(times * pattern for times, pattern in chosen).tolist() == [10, 10, 19]
