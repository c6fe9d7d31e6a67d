"""Packing token sequences by column generation, as stock is cut.

Documents are the demand, sequences the stock. Lengths are rounded up to a hundred sizes, and a linear
program decides how often each pattern of sizes is used. It starts from simple patterns; a
knapsack over the current prices of the sizes finds the next pattern worth adding, until none is.
The numbers are rounded down, documents take the places of their size in order of length, and
the few left over go by best fit. What room remains is filled with the ends of long documents, which are cut
anyway, with short documents and with a small share of the others, laid end to end and cut where the gaps end.

The plan depends on the number of documents of each length only, so it is as small for any corpus.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import Counter, deque
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versus.llm.tables import materialize, slices
from versus.llm.tokens import PieceEncoder, encoder

# One document in so many, and those shorter than the capacity divided by ``SHORT``, fill what room is left.
# Lengths that leave more room than these fill, as when all exceed half the capacity, call for the next number.
FILLER_SHARES = (32, 4, 1)
SHORT = 64
# Sizes between a power of two and the next.
STEPS = 16

# A number of sequences, and how many documents of each length every one of them holds.
Layout = tuple[int, Counter]


def _size_of(length: int, capacity: int) -> int:
    """``length`` rounded up to a size of the plan."""
    step = 1 << max(0, length.bit_length() - STEPS.bit_length())
    return min(-(-length // step) * step, capacity)


def _dearest(prices: np.ndarray, sizes: list[int], capacity: int) -> np.ndarray:
    """Numbers of each size that fit into ``capacity`` and have the highest total price, by dynamic programming."""
    best, steps = np.zeros(capacity + 1), []
    for i in np.flatnonzero(prices > 1e-12).tolist():
        times = 1
        while times * sizes[i] <= capacity:
            width = times * sizes[i]
            offer = best[:-width] + times * prices[i]
            steps.append((i, times, width, offer > best[width:]))
            np.maximum(best[width:], offer, out=best[width:])
            times *= 2
    pattern, room = np.zeros(len(sizes)), capacity
    for i, times, width, taken in reversed(steps):
        if room >= width and taken[room - width]:
            pattern[i] += times
            room -= width
    return pattern


def choose_patterns(sizes: list[int], demand: list[int], capacity: int, slack: float = 1e-3) -> list[tuple[int, np.ndarray]]:
    """Whole numbers of patterns (numbers of each size) that together hold no more than ``demand``.

    The linear program behind them is solved to within ``slack`` of the fewest sequences.
    """
    unit = int(np.gcd.reduce([capacity, *sizes]))
    sizes, capacity = [s // unit for s in sizes], capacity // unit
    basis = np.diag([float(capacity // s) for s in sizes])
    wanted = np.array(demand, float)
    while True:
        inverse = np.linalg.inv(basis)
        amounts, prices = inverse @ wanted, inverse.sum(axis=0)
        pattern = _dearest(prices, sizes, capacity)
        if prices @ pattern <= 1 + slack:
            break
        change = inverse @ pattern
        leaving = np.where(change > 1e-9, np.maximum(amounts, 0) / np.maximum(change, 1e-9), np.inf)
        basis[:, int(leaving.argmin())] = pattern
    chosen = []
    left = wanted.copy()
    for amount, pattern in sorted(zip(amounts, basis.T), key=lambda c: -c[0]):
        times = int(min([amount + 1e-6, *(left[pattern > 0] // pattern[pattern > 0])]))
        if times > 0:
            left -= times * pattern
            chosen.append((times, pattern.astype(int)))
    return chosen


def _take(stock: deque, n: int) -> list[tuple[int, int]]:
    """The next ``n`` documents of a size as (length, number)."""
    out = []
    while n:
        length, have = stock.popleft()
        out.append((length, min(n, have)))
        if have > n:
            stock.appendleft((length, have - n))
        n -= out[-1][1]
    return out


def plan_layouts(histogram: dict[int, int], capacity: int) -> list[Layout]:
    """Layouts that hold every document of ``histogram`` (number by length, none above ``capacity``) once."""
    stocks: dict[int, deque] = {}
    for length, n in sorted(histogram.items(), reverse=True):
        stocks.setdefault(_size_of(length, capacity), deque()).append((length, n))
    sizes = list(stocks)
    layouts: list[Layout] = []
    for times, pattern in choose_patterns(sizes, [sum(n for _, n in s) for s in stocks.values()], capacity) if sizes else []:
        # A place of the pattern takes documents of nearly one length in all its sequences; a new layout starts where one changes.
        places = [_take(stocks[size], times) for size, n in zip(sizes, pattern) for _ in range(n)]
        ends = [np.cumsum([n for _, n in place]).tolist() for place in places]
        for first, last in pairwise(sorted({0, *(e for place in ends for e in place)})):
            layouts.append((last - first, Counter(place[bisect(end, first)][0] for place, end in zip(places, ends))))

    rooms: list[tuple[int, int]] = []
    extra: list[Counter] = []
    for length, n in sorted((item for stock in stocks.values() for item in stock), reverse=True):
        for _ in range(n):
            at = bisect(rooms, (length, -1))
            room, i = rooms.pop(at) if at < len(rooms) else (capacity, len(extra))
            if i == len(extra):
                extra.append(Counter())
            extra[i][length] += 1
            insort(rooms, (room - length, i))
    return layouts + [(1, lengths) for lengths in extra]


class PackingPlan:
    """Where the n-th document of each length goes, and which gaps take what is laid end to end."""

    def __init__(self, whole: dict[int, int], fillers: dict[int, int], capacity: int):
        ranks, sequence, filled = Counter(), 0, 0
        places, gaps = [], []
        for copies, lengths in plan_layouts(whole, capacity):
            offset = 0
            for length, n in lengths.items():
                places.append((length, ranks[length], sequence, offset, n))
                ranks[length] += copies * n
                offset += length * n
            if offset < capacity:
                gaps.append((filled, sequence, offset, capacity - offset))
                filled += copies * (capacity - offset)
            sequence += copies
        self.starts, total = {}, 0
        for length, n in sorted(fillers.items(), reverse=True):
            self.starts[length] = total
            total += length * n
        rest, self.padding = max(0, total - filled), max(0, filled - total)
        gaps.append((filled, sequence, 0, capacity))
        filled, sequence = filled + rest // capacity * capacity, sequence + rest // capacity
        for bit in reversed(range((rest % capacity).bit_length())):  # powers of two need no padding
            if rest % capacity >> bit & 1:
                gaps.append((filled, sequence, 0, 1 << bit))
                filled, sequence = filled + (1 << bit), sequence + 1
        self.places = np.array(sorted(places), np.int64).reshape(-1, 5)
        self.gaps, self.sequences = gaps, sequence
        self.gap_starts = [g[0] for g in gaps]

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of whole documents, given their length and rank among those of that length."""
        keys = self.places[:, 0] << 44 | self.places[:, 1]
        row = self.places[np.searchsorted(keys, lengths << 44 | ranks, side="right") - 1]
        copy, turn = np.divmod(ranks - row[:, 1], row[:, 4])
        return row[:, 2] + copy, row[:, 3] + turn * lengths

    def cut(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """Parts of a filler as (start in it, length, sequence, offset)."""
        at, start, out = self.starts[length] + rank * length, 0, []
        while start < length:
            first, sequence, offset, gap = self.gaps[bisect(self.gap_starts, at) - 1]
            copy, inside = divmod(at - first, gap)
            part = min(gap - inside, length - start)
            out.append((start, part, sequence + copy, offset + inside))
            at, start = at + part, start + part
        return out


def _pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, share: int) -> DataFrame:
    """Full pieces of long documents, then what is left of every document.

    Each has its task and its rank among that task's pieces of equal length; fillers carry their ids.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "filler", "task", "rank"]

    def run(batches):
        pieces, task, seen = encoder(PieceEncoder, definition), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows, kept = [], []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), pieces.ids(batch.column("text").cast(pa.binary()).to_pylist())):
                ids += end
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    length = len(part) // 4
                    filler = length < capacity and (start > 0 or length * SHORT < capacity or crc32(str(doc_id).encode()) % share == 0)
                    rows.append((doc_id, start, length, crc32(part), tokens, filler, task, seen[filler, length]))
                    kept.append(part if filler else None)
                    seen[filler, length] += 1
            types = (*[pa.int64()] * 5, pa.bool_(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows), types)), pa.array(kept, pa.binary())], names=[*names, "ids"])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, filler boolean, task int, rank long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pack_tightly(docs: DataFrame, definition: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids_crc32``, the document's
    ``doc_tokens``, and its place: ``sequence_id`` and ``offset``.

    A document is its ids and ``end_id``. Most documents of up to ``capacity`` ids stay whole. All sequences are full, but
    for a few at the end that are as long as a power of two. A null text is empty and has the end id
    alone. Repeated rows are packed as often as they occur; other columns are not read.
    """
    key = ["filler", "length"]
    for share in FILLER_SHARES:
        pieces = materialize(_pieces(docs, definition, end_id, capacity, share), "stock")
        histograms: dict[bool, dict[int, int]] = {False: {}, True: {}}
        for row in pieces.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).toLocalIterator():
            histograms[row["filler"]][row["length"]] = row["n"]
        plan = PackingPlan(histograms[False], histograms[True], capacity)
        if not plan.padding:
            break
    counts = pieces.groupBy(*key, "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(*key, "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def place(batches):
        for batch in batches:
            cut = batch.column("filler")
            whole = batch.filter(pc.invert(cut))
            sequence, offset = plan.place(whole.column("length").to_numpy(), whole.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*whole.columns[:5], pa.array(sequence), pa.array(offset)], names=names)
            rows = []
            for r in batch.filter(cut).to_pylist():
                for start, length, sequence_id, at in plan.cut(r["length"], r["rank"]):
                    part = r["ids"][4 * start : 4 * (start + length)]
                    rows.append((r["doc_id"], r["start"] + start, length, crc32(part), r["doc_tokens"], sequence_id, at))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    rank = (F.col("rank") + F.col("earlier")).alias("rank")
    ranked = pieces.join(earlier, [*key, "task"]).select(*names[:5], "filler", rank, "ids")
    return ranked.mapInArrow(place, ", ".join(f"{name} long" for name in names))
