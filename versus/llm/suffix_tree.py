"""Scoring texts with a probabilistic suffix tree over bytes, beside a word-count baseline.

The tree's states are contexts of up to ``DEPTH`` preceding bytes. A context is
kept if its next-byte distribution diverges from that of the context one byte
shorter by more than chance would. Each kept distribution is smoothed with that
of its shorter context, down to the uniform one, and each byte of a text is
scored in the longest kept context that fits.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versus.llm.tables import materialize, slices

DEPTH = 5
# Words are joined by single spaces, so a line feed is free to mark where a text begins and ends.
EDGE = b"\n"
END = b""
# Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1_000_000
# The same for grams.
HELD_GRAMS = 4_000_000
# Text scored at a time: its positions are sorted, which takes some 60 bytes of memory for each.
SCORED_BYTES = 1_000_000
# Words in a piece of a long text, and pieces scored together.
PIECE_WORDS = 200_000
PIECES = 1 << 15


def _words(batch: pa.RecordBatch) -> list[list[bytes]]:
    """Words of each text in UTF-8, A-Z lower-cased; none for a null text."""
    return [(t or b"").lower().split() for t in batch.column("text").cast(pa.binary()).to_pylist()]


def count_tokens(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; the empty word counts the ends, one per text."""

    def run(batches):
        held: Counter = Counter()

        def sent():
            batch = pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return batch

        for batch in slices(batches):
            words = _words(batch)
            held.update(chain.from_iterable(words))
            held[END] += len(words)
            if len(held) > HELD_WORDS:
                yield sent()
        yield sent()

    parts = docs.select("text").mapInArrow(run, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def _pieces(words: list[list[bytes]]) -> tuple[list[bytes], list[int]]:
    """The texts in pieces of bounded length, each after the ``DEPTH`` bytes before it, and the number of each one's text."""
    pieces, texts = [], []
    for i, text in enumerate(words):
        for start in range(0, max(len(text), 1), PIECE_WORDS):
            before = EDGE * DEPTH + b"".join(w + b" " for w in text[max(0, start - DEPTH) : start])
            end = EDGE if start + PIECE_WORDS >= len(text) else b" "
            pieces.append(before[-DEPTH:] + b" ".join(text[start : start + PIECE_WORDS]) + end)
            texts.append(i)
    return pieces, texts


def _grams(pieces: list[bytes]) -> np.ndarray:
    """Every byte of all pieces but the ones before them, below the ``DEPTH`` bytes before it, the nearest one on top."""
    stream = np.frombuffer(b"".join(pieces), np.uint8)
    size = max(stream.size - DEPTH, 0)
    packed = np.zeros(size, np.int64)
    for i in (*reversed(range(DEPTH)), DEPTH):
        packed = (packed << 8) | stream[i : i + size]
    predicted = np.ones(stream.size, bool)
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    predicted[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return packed[predicted[DEPTH:]]


def _together(pieces: list[bytes]) -> Iterator[list[bytes]]:
    """Runs of pieces of some ``SCORED_BYTES`` and ``PIECES`` at most."""
    start = total = 0
    for i, piece in enumerate(pieces):
        total += len(piece)
        if total >= SCORED_BYTES or i + 1 - start == PIECES or i + 1 == len(pieces):
            yield pieces[start : i + 1]
            start, total = i + 1, 0


def count_grams(docs: DataFrame) -> DataFrame:
    """``gram`` and ``n``: every predicted byte packed below the ``DEPTH`` bytes before it."""

    def merged(codes, counts):
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        return codes[first], np.add.reduceat(counts, first)

    def run(batches):
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in slices(batches):
            for pieces in _together(_pieces(_words(batch))[0]):
                found = np.unique(_grams(pieces), return_counts=True)
                codes, counts = merged(np.r_[codes, found[0]], np.r_[counts, found[1]])
                if len(codes) > HELD_GRAMS:
                    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["gram", "n"])
                    codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where those are."""
    at = np.searchsorted(keys, wanted)
    hit = np.flatnonzero(at < len(keys))
    hit = hit[keys[at[hit]] == wanted[hit]]
    return hit, at[hit]


@dataclass
class SuffixTree:
    """Kept contexts and the bytes seen after them, as sorted keys.

    A context's key is its length above its bytes, the nearest one on top, so that contexts which
    extend one another lie close together; that of a byte seen after it is
    the context's key above the byte. ``log10`` holds the probability of each seen
    byte, ``unseen`` what a context adds to the shorter one's for any other.
    """

    contexts: np.ndarray
    unseen: np.ndarray
    nexts: np.ndarray
    log10: np.ndarray

    def predict(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram after the bytes before it."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for k in reversed(range(DEPTH + 1)):
            keys = (k << 8 * (DEPTH + 1)) | (grams[left] >> 8 * (DEPTH - k + 1) << 8) | (grams[left] & 255)
            kept, context = _found(self.contexts, keys >> 8)
            seen, at = _found(self.nexts, keys[kept])
            out[left[kept]] += self.unseen[context]
            out[left[kept[seen]]] += self.log10[at] - self.unseen[context[seen]]
            left = np.delete(left, kept[seen])
        out[left] -= math.log10(256)
        return out

    def score(self, words: list[list[bytes]]) -> np.ndarray:
        """Log10 probability of each text, its end included."""
        pieces, texts = _pieces(words)
        out, done = np.zeros(len(words)), 0
        for some in _together(pieces):
            # The piece's number rides below its grams, so one plain sort brings equal grams together.
            number = np.repeat(np.arange(len(some)), [len(p) - DEPTH for p in some])
            grams = np.sort(_grams(some) << 15 | number)
            number, grams = grams & (PIECES - 1), grams >> 15
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            found = np.repeat(self.predict(grams[first]), np.diff(np.append(first, len(grams))))
            np.add.at(out, texts[done : done + len(some)], np.bincount(number, found, len(some)))
            done += len(some)
        return out


def learn_suffix_tree(docs: DataFrame, strength: float = 0.5, weight: float = 4.0) -> SuffixTree:
    """Learn from every text of ``docs``.

    A context is kept, however rare, if its gain in log-likelihood over the shorter
    context exceeds ``strength`` times half the log of all positions for each of its
    next bytes. Contexts that kept ones extend are kept too. ``weight`` is how many
    observations the shorter context counts for.
    """
    grams = materialize(count_grams(docs), "grams")
    total = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    levels = None
    for k in range(DEPTH + 1):
        context = F.shiftright("gram", 8 * (DEPTH - k + 1))
        level = grams.groupBy(F.lit(k).alias("k"), context.alias("context"), F.col("gram").bitwiseAND(F.lit(255)).alias("next")).agg(F.sum("n").alias("n"))
        levels = level if levels is None else levels.union(level)
    counted = materialize(levels.withColumn("size", F.sum("n").over(Window.partitionBy("k", "context"))), "contexts")
    shorter = counted.select((F.col("k") + 1).alias("k"), F.col("context").alias("suffix"), "next", (F.col("n") / F.col("size")).alias("p"))
    gains = counted.where("k > 0").withColumn("suffix", F.shiftright("context", 8)).join(shorter, ["k", "suffix", "next"])
    tested = gains.groupBy("k", "context").agg(F.sum(F.col("n") * F.log(F.col("n") / F.col("size") / F.col("p"))).alias("gain"), F.count(F.lit(1)).alias("nexts"))
    passed = tested.where(F.col("gain") > F.col("nexts") * strength * 0.5 * np.log(max(total, 2)))
    extended = passed.select("context", F.col("k").alias("full"), F.explode(F.sequence(F.lit(1), "k")).alias("k"))
    kept = extended.select("k", F.expr("shiftright(context, 8 * (full - k))").alias("context")).distinct()
    seen = counted.join(kept, ["k", "context"], "left_semi").union(counted.where("k = 0").select("k", "context", "next", "n", "size"))
    key = F.expr(f"shiftleft(cast(k as bigint), {8 * (DEPTH + 1)}) | shiftleft(context, 8) | next")
    return _build(seen.select(key.alias("key"), "n", "size").toArrow(), weight)


def _build(seen: pa.Table, weight: float) -> SuffixTree:
    """Smooth the counts of the bytes seen after each kept context, shorter contexts first."""
    keys, n, size = (seen[c].to_numpy() for c in ("key", "n", "size"))
    order = np.argsort(keys)
    keys, n, size = keys[order], n[order], size[order]
    chance = np.full(len(keys), 1 / 256)
    levels = np.searchsorted(keys, np.arange(DEPTH + 2) << 8 * (DEPTH + 1))
    for k in range(DEPTH + 1):
        part = slice(levels[k], levels[k + 1])
        if k:
            context = (keys[part] & ((1 << 8 * (k + 1)) - 1)) >> 16
            shorter = ((k - 1) << 8 * (DEPTH + 1)) | (context << 8) | (keys[part] & 255)
            chance[part] = chance[np.searchsorted(keys, shorter)]
        chance[part] = (n[part] + weight * chance[part]) / (size[part] + weight)
    contexts, first = np.unique(keys >> 8, return_index=True)
    return SuffixTree(contexts, np.log10(weight / (size[first] + weight)), keys, np.log10(chance))


def score_texts(docs: DataFrame, training: DataFrame, frequent_words: int = 1 << 19) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are words and one end per text. ``base_score`` sums the log10 of their
    add-one smoothed shares among the training tokens, ``score`` is the suffix
    tree's log10 probability of the same words. Counts of the most frequent words,
    ``frequent_words`` at most, go to every task; the other words are joined with
    their counts, row by row, whatever their ids. Null texts are empty.
    """
    counts = materialize(count_tokens(training), "token-counts")
    summary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v"), F.coalesce(F.sum(F.when(F.length("word") == 0, F.col("n"))), F.lit(0)).alias("ends")).first()
    tokens, floor = summary["n"], np.log10(summary["n"] + summary["v"] + 1)
    octave = F.floor(F.log2("n") * 8)
    sizes = sorted(((r[0], r[1]) for r in counts.groupBy(octave).count().toLocalIterator()), reverse=True)
    fits = [size for size, room in zip((s for s, _ in sizes), np.cumsum([n for _, n in sizes])) if room <= frequent_words]
    common = counts.where(octave >= (min(fits) if fits else 1e9)).toArrow()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((common["word"].combine_chunks(), common["n"].to_numpy()))
    tree = spark.sparkContext.broadcast(learn_suffix_tree(training))
    ends = summary["ends"]

    def run(batches):
        known = dict(zip(shared.value[0].to_pylist(), np.log10(shared.value[1] + 1.0).tolist()))
        for batch in slices(batches, size=SCORED_BYTES):
            words = _words(batch)
            gains = [[known.get(w) for w in text] for text in words]
            rare = [[w for w, g in zip(text, gain) if g is None] for text, gain in zip(words, gains)]
            sums = [sum(g for g in gain if g is not None) + math.log10(ends + 1) for gain in gains]
            sizes = [len(text) + 1 for text in words]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()),
                pa.array(tree.value.score(words)), pa.array(rare, pa.list_(pa.binary())),
            ], names=["doc_id", "n_tokens", "common", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, common double, score double, rare array<binary>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    words = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    found = words.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rest"), F.count(F.lit(1)).alias("n_rare"))
    n_rare, rest = F.coalesce("n_rare", F.lit(0)), F.coalesce("rest", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - F.size("rare") - (0 if ends else 1) + n_rare).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("common") + rest - F.col("n_tokens") * float(floor)).alias("base_score"), "score",
    )
