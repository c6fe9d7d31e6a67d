"""Passages that repeat the same words over and over, such as stuck generators or copied boilerplate leave.

A run is a stretch of words with period q: words q apart are equal. Its first word and the
one q later start suffixes that share all of the run but one period, and no suffix between them
shares as much. So the suffixes of a text are united into classes by decreasing common
prefix, each class an ordered set of positions. Two positions that become neighbours in a class
while no farther apart than their common prefix reaches are the start of a run.
"""

from __future__ import annotations

from bisect import bisect, insort
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versus.llm.tables import slices

RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, up to the length that tells all apart.

    Suffixes with an equal beginning share a rank. Each step sorts only those that still do.
    """
    order = np.argsort(words, kind="stable")
    first = np.append(True, words[order][1:] != words[order][:-1])
    index = np.arange(len(words))
    ranks = [np.empty(len(words), np.int32)]
    ranks[0][order] = np.maximum.accumulate(np.where(first, index, 0))
    while True:
        shared = ~(first & np.append(first[1:], True))
        order, width = order[shared], 1 << (len(ranks) - 1)
        if not len(order):
            return ranks
        last = ranks[-1]
        key = last[order].astype(np.int64) << 32 | last[order + width]
        by_key = np.argsort(key, kind="stable")
        order, key, index = order[by_key], key[by_key], index[: len(order)]
        first = np.append(True, key[1:] != key[:-1])
        group = np.append(True, key[1:] >> 32 != key[:-1] >> 32)
        ranks.append(last.copy())
        ranks[-1][order] += (np.maximum.accumulate(np.where(first, index, 0)) - np.maximum.accumulate(np.where(group, index, 0))).astype(np.int32)


def _common_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share ``least`` words or more: both positions and the number of words."""
    ranks = _suffix_ranks(words)
    known = min(least.bit_length() - 1, len(ranks) - 1)  # suffixes alone at this length share less than ``least`` with any
    _, group, size = np.unique(ranks[known], return_inverse=True, return_counts=True)
    some = np.flatnonzero(size[group] > 1)
    some = some[np.argsort(ranks[-1][some])]
    left, right = some[:-1], some[1:]
    shared = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        shared += (ranks[level][left + shared] == ranks[level][right + shared]).astype(np.int64) << level
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def _promising(left: np.ndarray, right: np.ndarray, shared: np.ndarray, repeats: int) -> np.ndarray:
    """Which links belong to a class with positions close enough for a run, given its longest common prefix."""
    if not len(left):
        return np.zeros(0, bool)
    starts = np.flatnonzero(np.append(True, left[1:] != right[:-1]))
    number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(left))))
    member, at = np.append(number, np.arange(len(starts))), np.append(right, left[starts])
    order = np.lexsort((at, member))
    member, at = member[order], at[order]
    gaps = np.where(member[1:] == member[:-1], np.diff(at), np.iinfo(np.int64).max)
    nearest = np.minimum.reduceat(gaps, np.flatnonzero(np.append(True, member[1:] != member[:-1])))
    return (nearest * 1.0 * (repeats - 1) <= np.maximum.reduceat(shared, starts))[number]


def find_runs(words: np.ndarray, length: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), ordered by start and period.

    ``words`` are word numbers. A run has at least ``length`` words and ``repeats`` periods, cannot be
    extended, and is given with its smallest period. The last number must occur nowhere else.
    """
    least = min(max(length - q, (repeats - 1) * q, 1) for q in range(1, length + 1))
    left, right, shared = _common_prefixes(words, least)
    use = _promising(left, right, shared, repeats)
    left, right, shared = left[use], right[use], shared[use]
    order = np.argsort(-shared, kind="stable")
    classes = {p: [p] for p in np.union1d(left, right).tolist()}
    runs = []

    def meet(first: int, second: int, common: int) -> None:
        period = second - first
        if common + period >= max(length, repeats * period) and (not first or words[first - 1] != words[second - 1]):
            runs.append((first, common + period, period))

    for a, b, common in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        small, large = sorted((classes[a], classes[b]), key=len)
        for i, p in enumerate(small):
            place = bisect(large, p)
            if place and (not i or small[i - 1] < large[place - 1]):
                meet(large[place - 1], p, common)
            if place < len(large) and (i + 1 == len(small) or small[i + 1] > large[place]):
                meet(p, large[place], common)
            classes[p] = large
        if len(small) << 6 < len(large):
            for p in small:
                insort(large, p)
        else:
            large += small
            large.sort()
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats, joined by single spaces."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())


def collapse_repetition(docs: DataFrame, length: int = 6, repeats: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``: every text's runs, and its words with one period of each left.

    Words are what ASCII white space separates; ``runs`` are (start, length, period) in words, by start and
    period. ``length`` and ``repeats`` are the fewest words and periods of a run. Null and blank texts
    have no runs and an empty ``collapsed``. Repeated rows each get their own; other columns are not read.
    """

    def run(batches):
        for batch in slices(batches):
            texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            numbers, fresh = [], count()
            for words in texts:  # numbers of their own keep the texts apart, and so does one after each
                known: dict[bytes, int] = {}
                numbers += [known[w] if w in known else known.setdefault(w, next(fresh)) for w in words]
                numbers.append(next(fresh))
            starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            runs = find_runs(np.array(numbers, np.int64), length, repeats)
            for text, (start, *rest) in zip((np.searchsorted(starts, [r[0] for r in runs], side="right") - 1).tolist(), runs):
                found[text].append((start - int(starts[text]), *rest))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in found], RUN_TYPE),
                    pa.array(map(_collapse, texts, found), pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def describe_repetition(collapsed: DataFrame) -> DataFrame:
    """One row per text of ``collapse_repetition``: number of runs, the most repetitive one, and checksums of runs and text.

    The most repetitive run has the most periods; ties go to the first start, then the shortest period.
    Its columns are null where there is no run.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r.length / r.period, (-r.start).alias("before"), (-r.period).alias("within"), r.length)))
    found = collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), "runs", "collapsed")
    start, length, period = -F.col("top.before"), F.col("top.length"), -F.col("top.within")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id",
        "n_runs",
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.col("n_runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
