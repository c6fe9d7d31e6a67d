"""Benchmark items inside documents: MinHash containment search by item size, then exact containment.

Most documents are far longer than any item, so similarity of whole sets says
nothing; what counts is how much of the item a document contains. Items are
partitioned by size. An item's sketch holds its smallest shingle hashes, as many
as the largest item of its partition can lose at the threshold plus one, so a
document that contains enough of the item holds at least one value of the sketch.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versus.llm.tables import materialize, slices

# Bits of the filter of item shingles. Its size does not depend on the data.
FILTER_BITS = 1 << 25
WORD = re.compile(r"\w+")


def _shingle_codes(words: list[str], size: int) -> np.ndarray:
    """One filter position per run of ``size`` words."""
    codes = np.fromiter(map(crc32, map(str.encode, words)), np.uint64, len(words))
    mixed = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i : i + mixed.size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed % np.uint64(FILTER_BITS)


def _item_shingles(items: DataFrame, size: int) -> DataFrame:
    """``item_id``, ``shingle`` and ``n``, the item's number of distinct shingles.

    An item of fewer than ``size`` words is its own only shingle.
    """

    def run(batches):
        for batch in slices(batches):
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = WORD.findall(text.lower())
                length = min(size, len(words)) or size
                shingles = {" ".join(words[i : i + length]) for i in range(len(words) - length + 1)}
                rows += [(item, s, len(shingles)) for s in shingles]
            columns = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32()))], names=["item_id", "shingle", "n"])

    rows = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    return rows.mapInArrow(run, "item_id long, shingle string, n int").distinct()


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """Packed bits of ``FILTER_BITS`` positions, set where an item shingle falls."""

    def run(batches):
        used = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            for shingle in batch.column("shingle").to_pylist():
                words = shingle.split(" ")
                used[_shingle_codes(words, len(words))] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used).astype(np.int32))], names=["bit"])

    bits = np.zeros(FILTER_BITS, bool)
    bits[shingles.select("shingle").mapInArrow(run, "bit int").distinct().toArrow()["bit"].to_numpy()] = True
    return np.packbits(bits)


def _document_shingles(docs: DataFrame, packed: np.ndarray, sizes: list[int]) -> DataFrame:
    """``doc_id`` and ``shingle`` of the document shingles, of any of ``sizes``, that pass the filter of item shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def run(batches):
        bits = shared.value
        for batch in slices(batches):
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = WORD.findall(text.lower())
                shingles = set()
                for size in sizes:
                    codes = _shingle_codes(words, size)
                    hits = np.flatnonzero((bits[codes >> np.uint64(3)] >> (np.uint64(7) - (codes & np.uint64(7))).astype(np.uint8)) & 1)
                    shingles |= {" ".join(words[i : i + size]) for i in hits.tolist()}
                ids += [doc_id] * len(shingles)
                found += shingles
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())], names=["doc_id", "shingle"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return rows.mapInArrow(run, "doc_id long, shingle string")


def find_benchmark_items(docs: DataFrame, items: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` wherever a document holds at least ``threshold``
    of an item's distinct shingles of ``size`` words.

    Words are lower-cased runs of letters, digits and underscores, so case,
    punctuation and line breaks do not matter. An item with fewer words must occur
    as a whole; one without words matches nothing; null texts and ids match nothing; rows that repeat
    an id count as one text. Other columns are not read.
    """
    shingles = materialize(_item_shingles(items, size), "item-shingles")
    # The lengths that occur, at most ``size`` of them.
    sizes = [r[0] for r in shingles.select(F.size(F.split("shingle", " "))).distinct().collect()]
    held = materialize(_document_shingles(docs, _filter_of(shingles), sizes).distinct(), "document-shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1  # of the item's size partition
    losses = F.floor(largest * F.lit(1 - threshold) + 1e-9)
    ranked = shingles.groupBy("item_id", "n").agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("shingle").alias("h"), "shingle"))).alias("all"))
    sketch = ranked.select("item_id", F.explode(F.slice("all", F.lit(1), (losses + 1).cast("int"))).alias("s")).select("item_id", "s.shingle")
    candidates = held.join(sketch, "shingle").select("doc_id", "item_id").distinct()
    shared = candidates.join(shingles, "item_id").join(held, ["doc_id", "shingle"])
    counted = shared.groupBy("doc_id", "item_id", "n").agg(F.count(F.lit(1)).alias("shared"))
    return counted.where(F.col("shared") >= F.ceil(F.col("n") * threshold - 1e-9)).select(
        "doc_id", "item_id", (F.col("shared") / F.col("n")).alias("containment")
    )
