"""The entity roster: header checks and the spreadsheet (CSV) export format.

A roster carries 22 required columns. Stored tables use snake-case names
(``entity_index``, ``species``, ``type1`` ...); spreadsheet exports use the
original headers (``Index``, ``Species``, ``Type1``, ``Sp.Attack`` ...) and some
old exports misspell ``Type2`` as ``Tyep2``. :func:`conform_schema` maps any of
these spellings to the raw snake-case names and rejects a table that lacks one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_COLUMNS = (
    "entity_index", "species", "type1", "type2", "ability1", "ability2", "ability3",
    "level", "base_experience", "hp", "attack", "defence", "sp_attack", "sp_defence",
    "speed", "total", "weight", "height", "seed_type", "egg_type1", "egg_type2", "moves",
)

# Header spellings accepted for each raw column, compared after dropping case, blanks,
# dots, hyphens and underscores. "tyep2" is the legacy misspelling of type2.
HEADER_ALIASES = {
    "entityindex": "entity_index", "index": "entity_index",
    "species": "species",
    "type1": "type1", "type2": "type2", "tyep2": "type2",
    "ability1": "ability1", "ability2": "ability2", "ability3": "ability3",
    "level": "level", "baseexperience": "base_experience",
    "hp": "hp", "attack": "attack", "defence": "defence",
    "spattack": "sp_attack", "spdefence": "sp_defence", "speed": "speed",
    "total": "total", "weight": "weight", "height": "height",
    "seedtype": "seed_type", "eggtype1": "egg_type1", "eggtype2": "egg_type2",
    "moves": "moves",
}


class MissingColumnError(ValueError):
    """The roster lacks a required column."""


def _header_key(name: str) -> str:
    return re.sub(r"[\s._\-]", "", name.strip().lower())


def conform_schema(df: DataFrame, required: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Rename known header spellings to the raw names; fail on a missing column.

    Unknown extra columns are dropped. The first column matching a name wins.
    """
    chosen: dict[str, str] = {}
    for original in df.columns:
        target = HEADER_ALIASES.get(_header_key(original))
        if target and target not in chosen:
            chosen[target] = original
    for name in required:
        if name not in chosen:
            raise MissingColumnError(f"roster lacks required column {name!r}")
    return df.select(*[df[f"`{chosen[name]}`"].alias(name) for name in required])


def read_entities_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a spreadsheet export: Latin-1 CSV with a header, every cell as text.

    ``path`` is one file or a folder of them. Quoted cells may hold line breaks, so a file is
    read by one task; cells come through unchanged, blanks at their ends included.

    The index column is read as a long; missing-word handling and typing happen
    in :func:`versus.operators.clean.clean_roster`, as for stored tables.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    conformed = conform_schema(raw)
    return conformed.withColumn("entity_index", conformed["entity_index"].cast(T.LongType()))
