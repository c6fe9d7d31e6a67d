"""SimHash near-duplicate groups by pigeonhole blocks.

A 64-bit fingerprint is split into ``max_bits + 2`` blocks. Two fingerprints
that differ in at most ``max_bits`` bits agree on at least two whole blocks, so
joining on every pair of blocks finds all close pairs without comparing the rest.
Hamming distance then decides.
"""

from __future__ import annotations

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from versus.llm.components import connected_components
from versus.llm.tables import materialize, slices

SEED = 42
# Distinct fingerprints with equal blocks that one task compares at a time.
CELL = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """Unsigned SimHash of the UTF-8 ``text``: bit i is set if over half of the word shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    ones = sum(bits[i : i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed long, of every row. Null texts count as empty."""

    def run(batches):
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            codes = np.array([fingerprint(t or b"", shingle) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, code long")


def _block_keys(code: str, max_bits: int) -> Column:
    """Array with one long per pair of blocks: the pair's number above the bits of both blocks."""
    edges = list(pairwise(round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)))
    keys = []
    for number, ((a, b), (c, d)) in enumerate(combinations(edges, 2)):
        first = F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        second = F.shiftrightunsigned(code, c).bitwiseAND(F.lit((1 << (d - c)) - 1))
        keys.append(F.lit(number << 48) + F.shiftleft(first, d - c) + second)
    return F.array(*keys)


def _close_links(codes: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect whatever of ``codes`` is connected by distances up to ``max_bits``.

    Searches outward from one code at a time among those not reached yet, so a
    dense group costs about one link and one comparison round for each member.
    """
    ends: tuple[list, list] = ([], [])
    left = codes
    while left.size > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            code = frontier.pop()
            near = np.bitwise_count(left ^ code) <= max_bits
            if near.any():
                hits = left[near]
                ends[0].append(np.full(hits.size, code))
                ends[1].append(hits)
                frontier.extend(hits)
                left = left[~near]
    return ends


def near_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs in ``code`` that connect all pairs within ``max_bits``.

    Fingerprints that share blocks are compared inside one task, ``CELL`` at a
    time. A larger set is dealt into parts, and every two parts meet in a task
    of their own, so that no pair is missed and no task grows with the set.
    """
    keyed = codes.select("code", F.explode(_block_keys("code", max_bits)).alias("key"))
    large = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(part, j) * F.col("parts") + F.greatest(part, j))
    dealt = keyed.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.select("code", "key", F.explode(cells).alias("cell"))

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys, cell = held["key"].to_numpy(), held["cell"].to_numpy()
            last = np.flatnonzero((keys != keys[-1]) | (cell != cell[-1])) if keys.size else []
            if len(last):  # the last set may go on in the next batch
                yield from compare(held.slice(0, last[-1] + 1))
                held = held.slice(last[-1] + 1)
        if held is not None and held.num_rows:
            yield from compare(held)

    def compare(table):
        keys, cell, code = (table[c].to_numpy() for c in ("key", "cell", "code"))
        code = code.view(np.uint64)
        start = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (cell[1:] != cell[:-1]), True])
        size = np.diff(start)
        pairs = start[:-1][size == 2]
        near = pairs[np.bitwise_count(code[pairs] ^ code[pairs + 1]) <= max_bits]
        a, b = [code[near]], [code[near + 1]]
        for i in np.flatnonzero(size > 2):
            more = _close_links(code[start[i] : start[i + 1]], max_bits)
            a += more[0]
            b += more[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    return dealt.repartition("key", "cell").sortWithinPartitions("key", "cell").select("code", "key", "cell").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits``
    differing bits reach, itself included. Texts without a word, null ones
    included, have fingerprint zero and link like any other. Exact copies share a
    fingerprint and are compared once. A row without ``doc_id`` gets its
    fingerprint and its group's id, null if no member has an id.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    first = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(first, max_bits))
    members = first.join(roots, first["code"] == roots["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root")
    )
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = members.join(lowest, "root").select("code", "component_id")
    return prints.join(groups, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
