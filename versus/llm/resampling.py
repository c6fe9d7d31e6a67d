"""Draw the documents that look most like a target set, at random but in proportion to how much they do.

Runs of words are hashed into buckets. A bucket's gain compares its share of the target
texts with its share of the corpus, and a document's weight is the mean gain of its own
features. Gumbel noise that depends on the id alone is added, so the highest scores are a
sample without replacement by weight. The lowest score drawn is found by weighted medians
of medians, without sorting the corpus; only what is drawn is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versus.llm.tables import materialize, slices
from versus.operators.ordinals import dense_ordinal

# Letters of ASCII in lower case, digits and everything beyond ASCII; the rest separates words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
BLOCK = 1 << 20
LAST = (1 << 63) - 1


def _features(text: bytes, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words, for about a megabyte of text at a time."""
    text, start = text.translate(WORD_BYTES), 0
    before: list[bytes] = []
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        words = before + text[start:end].split()
        found = [crc32(w) for w in words]
        yield np.array(found[len(before) :], np.int64) % buckets
        for n in range(1, longest):
            # Checksums go on from those of the runs one word shorter and a space.
            found = [crc32(w, crc32(b" ", c)) for c, w in zip(found, words[n:])]
            yield np.array(found[max(0, len(before) - n) :], np.int64) % buckets
        before, start = words[max(0, len(words) - longest + 1) :], end


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                for found in _features(text or b"", longest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target, with one added to every count."""
    corpus_total, target_total = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (target + 1.0) * corpus_total / ((corpus + 1.0) * target_total)
    return np.array([floor(1000 * log(r)) for r in ratios.tolist()], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words``, ``weight`` and ``score`` of every row."""

    def noise(doc_id: int | None) -> int:
        key = f"{seed}:{'' if doc_id is None else doc_id}"
        return floor(-1000 * log(-log((int(sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))

    def run(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                features = words = total = 0
                for i, found in enumerate(_features(text or b"", longest, len(gains))):
                    features += len(found)
                    words += 0 if i % longest else len(found)
                    total += int(gains[found].sum())
                weight = total // features if features else 0
                rows.append((doc_id, features, words, weight, weight + noise(doc_id)))
            names = ["doc_id", "n_features", "n_words", "weight", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    schema = "doc_id long, n_features long, n_words long, weight long, score long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def nth_smallest(rows: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """The ``n``-th smallest integer (from 0) of ``value``, and how many of those equal to it come before the ``n``-th.

    Each partition names the median of what it has left. The median of those, weighted by how much is left,
    has at least a quarter of all values on either side, so one side can go. The next medians of
    both sides come with the counts, so each step reads the rows once.
    """
    rows = rows.select(value.alias("v"), F.spark_partition_id().alias("part"))

    def medians(*sides: Column) -> list[list[tuple[int, int]]]:
        found = [x for i, s in enumerate(sides) for x in (
            F.count_if(s).alias(f"n{i}"), F.percentile_approx(F.when(s, F.col("v")), F.lit(0.5), F.lit(1000)).alias(f"m{i}"))]
        parts = rows.groupBy("part").agg(*found).collect()
        return [sorted((p[f"m{i}"], p[f"n{i}"]) for p in parts if p[f"n{i}"]) for i in range(len(sides))]

    (left,) = medians(F.col("v").isNotNull())
    total = sum(size for _, size in left)
    while True:
        ranks = np.cumsum([size for _, size in left])
        pivot = left[int(np.searchsorted(ranks, ranks[-1] / 2))][0]
        below, above = medians(F.col("v") < pivot, F.col("v") > pivot)
        less, more = (sum(size for _, size in side) for side in (below, above))
        if n < less:
            rows, left, total = rows.where(F.col("v") < pivot), below, less
        elif n < total - more:
            return pivot, n - less
        else:
            rows, left, n, total = rows.where(F.col("v") > pivot), above, n - (total - more), more


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; ``rank`` is null if it is not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn (rounded down): those
    with the highest scores, ties to the smaller id. Null texts have no words, and texts without features
    weigh 0. Rows with a null id come last among ties. Repeated rows count, and are drawn, one by one.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    scored = score_documents(docs, gains, longest, seed).withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "document-weights")
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    order = [-F.col("score"), F.coalesce("doc_id", F.lit(LAST)), F.col("row")]
    chosen = F.lit(False)
    if drawn:
        # The last row drawn: its score, then its id among equal scores, then its row among equal ids.
        ties, left = able, drawn - 1
        for key in order:
            last, left = nth_smallest(scored.where(ties), key, left)
            chosen = chosen | (ties & (key < last))
            ties = ties & (key == last)
        chosen = chosen | ties
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = dense_ordinal(scored.where(chosen), order).select(*columns, (F.col("pos") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))
