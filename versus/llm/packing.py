"""Packing token sequences by linear grouping and best fit.

Only the number of pieces of each length matters for the plan, and there are no
more lengths than the capacity. Large lengths are dealt, in order, into groups of
equal numbers and rounded up to the largest of their group. For these few sizes the
plan looks for configurations that leave the least room, then puts the actual
lengths in their places, and fills what is left with small pieces by best fit. The
plan says where the n-th piece of a length goes; tasks apply it to their pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versus.llm.tables import materialize, slices
from versus.llm.tokens import PieceEncoder, encoder


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> Counter:
    """Numbers of sizes that, with one of number ``first`` among them, leave the least of ``capacity``.

    Marks every sum that the sizes can reach with the step that reached it, larger sizes first.
    """
    reached = np.full(capacity + 1, -1, np.int64)
    room = capacity - sizes[first]
    reached[0] = len(sizes)
    steps = []
    for i in range(first, len(sizes)):
        spare, times = left[i] - (i == first), 1
        while spare > 0 and times * sizes[i] <= room and reached[room] < 0:
            times = min(times, spare)
            jump = times * sizes[i]
            if jump > room:
                break
            new = (reached[: room - jump + 1] >= 0) & (reached[jump : room + 1] < 0)
            reached[jump : room + 1][new] = len(steps)
            steps.append((i, times))
            spare -= times
            times *= 2
    steps_of, total = Counter({first: 1}), int(np.flatnonzero(reached[: room + 1] >= 0)[-1])
    while total:
        i, times = steps[reached[total]]
        steps_of[i] += times
        total -= times * sizes[i]
    return steps_of


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> list[tuple[int, Counter]]:
    """How often to use which numbers of each size (largest first), until all pieces have a place."""
    left, out = list(counts), []
    for first in range(len(sizes)):
        while left[first]:
            chosen = _fullest(sizes, left, first, capacity)
            times = min(left[i] // n for i, n in chosen.items())
            for i, n in chosen.items():
                left[i] -= times * n
            out.append((times, chosen))
    return out


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 2048, small: float = 1 / 4) -> list[tuple[int, list[int]]]:
    """Layouts as (number of sequences, lengths in each) that place every piece once.

    ``histogram`` has the number of pieces of each length from 1 to ``capacity``.
    """
    large = [(size, n) for size, n in sorted(histogram.items(), reverse=True) if n and size > small * capacity]
    per_group = max(1, -(-sum(n for _, n in large) // groups))
    members: list[list[list[int]]] = []
    filled = per_group
    for size, n in large:
        while n:
            if filled == per_group:
                members.append([])
                filled = 0
            taken = min(n, per_group - filled)
            members[-1].append([size, taken])
            filled += taken
            n -= taken
    plan = _configurations([m[0][0] for m in members], [sum(n for _, n in m) for m in members], capacity)

    open_: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for times, chosen in plan:
        places = [i for i, n in chosen.items() for _ in range(n)]
        while times:
            # Places of one group draw on one stock, so a run lasts while each has a length of its own or they share it.
            need = Counter((i, members[i][-1][0]) for i in places)
            run = min([times, *(members[i][-1][1] // n for (i, _), n in need.items())])
            if run:
                lengths = [members[i][-1][0] for i in places]
                for i in places:
                    members[i][-1][1] -= run
            else:
                run, lengths = 1, []
                for i in places:
                    while not members[i][-1][1]:
                        members[i].pop()
                    lengths.append(members[i][-1][0])
                    members[i][-1][1] -= 1
            for i in set(places):
                while len(members[i]) > 1 and not members[i][-1][1]:
                    members[i].pop()
            times -= run
            open_[capacity - sum(lengths)].append((run, lengths))

    for size in sorted((s for s, n in histogram.items() if n and s <= small * capacity), reverse=True):
        n = histogram[size]
        while n:
            room = min((r for r in open_ if r >= size and open_[r]), default=capacity)
            copies, lengths = open_[room].pop() if open_[room] else (n, [])
            each = min(room // size, n)
            used = min(copies, n // each)
            open_[room - each * size].append((used, lengths + [size] * each))
            if copies > used and lengths:
                open_[room].append((copies - used, lengths))
            n -= used * each
    return [layout for layouts in open_.values() for layout in layouts]


def _places(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), ordered: where runs of equal pieces go."""
    rows, ranks, sequence = [], Counter(), 0
    for copies, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids, each with its task and its rank among that task's pieces of equal length."""

    def run(batches):
        pieces, task, seen = encoder(PieceEncoder, definition), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), pieces.ids(batch.column("text").cast(pa.binary()).to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` in the document's ids, ``ids_crc32``,
    and its place: ``sequence_id`` and ``offset``.

    A document is its ids and ``end_id``. Only one longer than ``capacity`` is cut, into pieces of
    that many ids and a rest. A null text is empty and has the end id alone. Repeated rows
    are packed as often as they occur; other columns are not read.
    """
    pieces = materialize(_pieces(docs, definition, end_id, capacity), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}
    places = _places(plan_packing(histogram, capacity))

    def place(batches):
        keys = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            row = places[np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, side="right") - 1]
            found = [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *found], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(earlier, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank")
    )
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
