"""The category affinity chart as a dimension table.

``affinity_table`` turns a sparse nested mapping {attacking category: {defending
category: factor}} into rows (src, dst, factor); a pair not listed means 1.
``DEFAULT_CHART`` is the classic 18-category chart, kept as replaceable data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The classic chart: for each attacking category, the defending categories it hits with
# factor 2, with factor 0.5 and with factor 0. Every other pair is 1 (Fire against Steel is 0.5).
DEFAULT_CHART_ROWS = (
    ("Normal", (), ("Rock", "Steel"), ("Ghost",)),
    ("Fire", ("Grass", "Ice", "Bug"), ("Fire", "Water", "Rock", "Dragon", "Steel"), ()),
    ("Water", ("Fire", "Ground", "Rock"), ("Water", "Grass", "Dragon"), ()),
    ("Electric", ("Water", "Flying"), ("Electric", "Grass", "Dragon"), ("Ground",)),
    ("Grass", ("Water", "Ground", "Rock"), ("Fire", "Grass", "Poison", "Flying", "Bug", "Dragon", "Steel"), ()),
    ("Ice", ("Grass", "Ground", "Flying", "Dragon"), ("Fire", "Water", "Ice", "Steel"), ()),
    ("Fighting", ("Normal", "Ice", "Rock", "Dark", "Steel"), ("Poison", "Flying", "Psychic", "Bug", "Fairy"), ("Ghost",)),
    ("Poison", ("Grass", "Fairy"), ("Poison", "Ground", "Rock", "Ghost"), ("Steel",)),
    ("Ground", ("Fire", "Electric", "Poison", "Rock", "Steel"), ("Grass", "Bug"), ("Flying",)),
    ("Flying", ("Grass", "Fighting", "Bug"), ("Electric", "Rock", "Steel"), ()),
    ("Psychic", ("Fighting", "Poison"), ("Psychic", "Steel"), ("Dark",)),
    ("Bug", ("Grass", "Psychic", "Dark"), ("Fire", "Fighting", "Poison", "Flying", "Ghost", "Steel", "Fairy"), ()),
    ("Rock", ("Fire", "Ice", "Flying", "Bug"), ("Fighting", "Ground", "Steel"), ()),
    ("Ghost", ("Psychic", "Ghost"), ("Dark",), ("Normal",)),
    ("Dragon", ("Dragon",), ("Steel",), ("Fairy",)),
    ("Dark", ("Psychic", "Ghost"), ("Fighting", "Dark", "Fairy"), ()),
    ("Steel", ("Ice", "Rock", "Fairy"), ("Fire", "Water", "Electric", "Steel"), ()),
    ("Fairy", ("Fighting", "Dragon", "Dark"), ("Fire", "Poison", "Steel"), ()),
)


def chart_mapping(rows=DEFAULT_CHART_ROWS) -> dict[str, dict[str, float]]:
    """The nested mapping {src: {dst: factor}} of a chart given as (src, twice, half, none) rows."""
    mapping: dict[str, dict[str, float]] = {}
    for src, twice, half, none in rows:
        cells = mapping.setdefault(src, {})
        for factor, dsts in ((2.0, twice), (0.5, half), (0.0, none)):
            for dst in dsts:
                cells[dst] = factor
    return mapping


def affinity_table(spark: SparkSession, mapping: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Rows (src, dst, factor) of a nested chart mapping; the default chart when none is given."""
    mapping = chart_mapping() if mapping is None else mapping
    rows = [(src, dst, float(f)) for src, cells in mapping.items() for dst, f in cells.items()]
    return spark.createDataFrame(rows, "src string, dst string, factor double")
