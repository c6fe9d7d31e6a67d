"""Near-duplicate vectors by epsilon grid order join.

Unit vectors are projected on their leading principal dimensions and sorted by
grid cells as wide as the largest distance that still links two of them. Runs of
the sorted sequence form blocks. Two blocks are compared only if their boxes come
close enough, and inside a pair both runs are halved again and again, skipping
halves that are provably too far apart. Of the vectors that then meet, only those whose
projections lie close enough are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from versus.llm.components import connected_components, forest
from versus.llm.tables import materialize

DIMENSIONS = 16
BLOCK = 1024


def _unit(values: list | None) -> np.ndarray | None:
    """The vector in double precision at length one; None if it is null, zero or not finite everywhere."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector /= np.abs(vector).max()  # squares then neither overflow nor vanish
    return vector / np.linalg.norm(vector)


def _principal_axes(vectors: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """Per vector size, the leading principal directions of at most ``sample`` vectors picked by hash.

    They only steer which comparisons can be skipped; any directions give the same links.
    """
    picked = vectors.select("unit", "rep").orderBy(F.xxhash64("rep")).limit(sample).toArrow()["unit"].to_pylist()
    by_size: dict[int, list] = {}
    for unit in picked:
        by_size.setdefault(len(unit) // 8, []).append(np.frombuffer(unit))
    return {size: np.linalg.eigh(np.cov(np.array(rows), rowvar=False, bias=True).reshape(size, size))[1][:, ::-1][:, :DIMENSIONS] for size, rows in by_size.items()}


def _distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows as (``vec_id``, ``same``), and per distinct vector and label one row with its copies counted.

    ``same`` is null for a vector that links with nothing.
    """

    def run(batches):
        for batch in batches:
            units = [None if label is None or i is None else _unit(v) for i, label, v in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding")))]
            found = [None if u is None else u.tobytes() for u in units]
            same = [None if u is None else xxh3_128_digest(u) for u in found]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(same, pa.binary()), pa.array(found, pa.binary())], names=["vec_id", "label", "same", "unit"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    units = materialize(rows.mapInArrow(run, "vec_id long, label string, same binary, unit binary"), "unit-vectors")
    distinct = units.where("same is not null").groupBy("label", "same").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
    return units.drop("unit"), distinct


def _blocks(distinct: DataFrame, axes: dict[int, np.ndarray], width: float, most: int) -> DataFrame:
    """Runs of up to ``most`` vectors of one label and size in grid order, with the box around their projections."""

    def project(batches):
        for batch in batches:
            points = []
            for unit in map(np.frombuffer, batch.column("unit").to_pylist()):
                axis = axes.get(unit.size)
                points.append((unit[:DIMENSIONS] if axis is None else unit @ axis).tolist())
            cells = [[math.floor(x / width) for x in p] for p in points]
            sizes = [len(u) // 8 for u in batch.column("unit").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int32()), pa.array(points, pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "size", "point", "cells"])

    def cut(batches):
        held: list = []

        def block():
            points = np.array([r["point"] for r in held])
            first = held[0]
            row = {
                "block": first["rep"], "label": first["label"], "size": first["size"], "low": points.min(0).tolist(), "high": points.max(0).tolist(),
                "reps": [r["rep"] for r in held], "copies": [r["copies"] for r in held], "points": points.tobytes(), "units": b"".join(r["unit"] for r in held),
            }
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == most or (held[0]["label"], held[0]["size"]) != (row["label"], row["size"])):
                    yield block()
                held.append(row)
        if held:
            yield block()

    schema = pa.schema([
        ("block", pa.int64()), ("label", pa.string()), ("size", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
        ("reps", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("points", pa.binary()), ("units", pa.binary()),
    ])
    placed = distinct.select("label", "rep", "copies", "unit").mapInArrow(project, "label string, rep long, copies long, unit binary, size int, point array<double>, cells array<int>")
    ordered = placed.repartitionByRange("label", "size", "cells").sortWithinPartitions("label", "size", "cells", "rep")
    return ordered.mapInArrow(cut, "block long, label string, size int, low array<double>, high array<double>, reps array<long>, copies array<long>, points binary, units binary")


def _close(p: np.ndarray, q: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``p`` and ``q`` of all points at most ``width`` apart; vectors are never closer than their projections."""
    apart = (p * p).sum(1)[:, None] + (q * q).sum(1) - 2 * (p @ q.T)
    return np.nonzero(apart <= width * width)


def _join_runs(a: dict, b: dict, threshold: float, width: float, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in both runs of all vectors that link, by halving the runs
    down to ``leaf`` vectors and skipping distant halves."""
    pairs, found = [(0, len(a["units"]), 0, len(b["units"]))], []
    while pairs:
        i, j, k, m = pairs.pop()
        p, q = a["points"][i:j], b["points"][k:m]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if gap @ gap > width * width:
            continue
        if max(j - i, m - k) <= leaf:
            x, y = _close(p, q, width)
            x, y = x + i, y + k
            linked = np.einsum("ij,ij->i", a["units"][x], b["units"][y]) >= threshold
            found.append((x[linked], y[linked]))
        elif j - i >= m - k:
            half = (i + j) // 2
            pairs += [(i, half, k, m), (half, j, k, m)]
        else:
            half = (k + m) // 2
            pairs += [(i, j, k, half), (i, j, half, m)]
    return tuple(np.concatenate([f[s] for f in found] or [np.zeros(0, np.int64)]) for s in (0, 1))


def _links(blocks: DataFrame, threshold: float, width: float, leaf: int) -> DataFrame:
    """``node``, ``root`` and ``links``: per pair of blocks and vector, how many vectors it links with there,
    and the smallest vector that these links reach."""
    boxes = blocks.select("block", "label", "size", "low", "high")

    def on_grid(rows: DataFrame, reach: int) -> DataFrame:
        """A row per grid cell, on the two leading dimensions, that the box or its surroundings touch."""
        for d, name in enumerate(("row", "column")):
            low, high = (F.floor(F.coalesce(F.get(c, F.lit(d)), F.lit(0.0)) / width).cast("int") for c in ("low", "high"))
            rows = rows.withColumn(name, F.explode(F.sequence(low - reach, high + reach)))
        return rows

    left = on_grid(boxes, 0)
    right = on_grid(boxes, 1).withColumnsRenamed({"block": "other", "low": "low2", "high": "high2"})
    gap = F.aggregate(
        F.arrays_zip("low", "high", "low2", "high2"), F.lit(0.0),
        lambda s, d: s + F.pow(F.greatest(F.lit(0.0), d["low"] - d["high2"], d["low2"] - d["high"]), F.lit(2.0)),
    )
    near = left.join(right, ["label", "size", "row", "column"]).where((F.col("block") <= F.col("other")) & (gap <= width * width))
    near = near.select("block", "other").distinct()
    data = blocks.select("block", "size", "reps", "copies", "points", "units")
    other = data.select(F.col("block").alias("other"), *[F.col(c).alias(f"{c}2") for c in ("reps", "copies", "points", "units")])

    def run(batches):
        def side(row, suffix):
            n = len(row[f"reps{suffix}"])
            arrays = {c: np.frombuffer(row[f"{c}{suffix}"]).reshape(n, -1) for c in ("points", "units")}
            return arrays | {c: np.array(row[f"{c}{suffix}"]) for c in ("reps", "copies")}

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                a, b = side(row, ""), side(row, "2")
                x, y = _join_runs(a, b, threshold, width, leaf)
                if row["block"] == row["other"]:
                    x, y = x[x < y], y[x < y]
                    ids, copies, shift = a["reps"], a["copies"], 0
                else:
                    ids, copies, shift = np.r_[a["reps"], b["reps"]], np.r_[a["copies"], b["copies"]], len(a["reps"])
                y = y + shift
                order = np.argsort(ids, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(order.size)
                root = ids[order][forest(ids.size, place[x], place[y])][place]
                links = np.bincount(x, copies[y], ids.size) + np.bincount(y, copies[x], ids.size)
                used = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(root[used]), pa.array(links[used].astype(np.int64))], names=["node", "root", "links"])

    return near.join(data, "block").join(other, "other").mapInArrow(run, "node long, root long, links long")


def near_vectors(vectors: DataFrame, threshold: float = 0.93, sample: int = 10_000, block: int = BLOCK) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if they have the same non-null ``label`` and a cosine of at least ``threshold`` in
    double precision. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    ``vec_id`` that links reach, ``kept`` marks the row that has it. A vector links with nothing and is kept if
    it is null, empty or zero, or has a null or non-finite component, or if its label is null;
    vectors of different sizes never link. A row without ``vec_id`` has no links and no component.
    ``block`` vectors at most are compared at a time. Copies are compared once and counted in full; a row that repeats an id counts as a copy.
    """
    width = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    rows, distinct = _distinct_vectors(vectors)
    distinct = materialize(distinct, "distinct-vectors")
    blocks = materialize(_blocks(distinct, _principal_axes(distinct, sample), width, block), "vector-blocks")
    links = materialize(_links(blocks, threshold, width, max(1, block // 16)), "vector-links")
    roots = connected_components(links, "node", "root").select(F.col("node").alias("rep"), "root")
    totals = links.groupBy(F.col("node").alias("rep")).agg(F.sum("links").alias("links"))
    found = distinct.select("label", "same", "rep", "copies").join(totals, "rep", "left").join(roots, "rep", "left")
    found = found.select(
        F.col("same").alias("same2"), F.col("label").alias("label2"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "rep").alias("component"),
    )
    joined = rows.join(found, (F.col("same") == F.col("same2")) & (F.col("label") == F.col("label2")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
