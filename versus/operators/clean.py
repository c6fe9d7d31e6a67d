"""Cleaning the roster into the entity table.

``clean_roster`` turns raw text cells into typed, filled columns and normalises
names; ``first_per_name`` keeps one row per name. Both are narrow per-row
projections plus (for the second) one aggregation keyed by name, which Spark
pre-aggregates on the map side, so a name repeated millions of times never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versus.functions.text import is_missing_word, normalize_key, null_if_missing, parse_int, parse_number, strip_ws
from versus.sources.roster import RAW_COLUMNS, conform_schema

ENTITY_COLUMNS = (
    "entity_id", "name", "cat1", "cat2", "trait1", "trait2", "trait3", "level", "base_experience",
    "hp", "attack", "defence", "sp_attack", "sp_defence", "speed", "total", "weight", "height",
    "seed_type", "group1", "group2", "tags",
)
STATS = ("hp", "attack", "defence", "sp_attack", "sp_defence", "speed")

# raw column -> (clean column, kind, fill value); kinds: key, name, text, int, double
CLEAN_RULES = {
    "entity_index": ("entity_id", "key", None),
    "species": ("name", "name", None),
    "type1": ("cat1", "text", None),
    "type2": ("cat2", "text", "None"),
    "ability1": ("trait1", "text", "Unknown"),
    "ability2": ("trait2", "text", "Unknown"),
    "ability3": ("trait3", "text", "Unknown"),
    "level": ("level", "int", 0),
    "base_experience": ("base_experience", "int", None),
    "hp": ("hp", "int", 0),
    "attack": ("attack", "int", 0),
    "defence": ("defence", "int", 0),
    "sp_attack": ("sp_attack", "int", 0),
    "sp_defence": ("sp_defence", "int", 0),
    "speed": ("speed", "int", 0),
    "total": ("total", "int", None),
    "weight": ("weight", "double", 0.0),
    "height": ("height", "double", 0.0),
    "seed_type": ("seed_type", "text", None),
    "egg_type1": ("group1", "text", "Unknown"),
    "egg_type2": ("group2", "text", "Unknown"),
    "moves": ("tags", "text", "Unknown"),
}


def _typed(raw: str, kind: str) -> Column:
    c = F.col(raw)
    if kind == "key":
        return c.cast("long")
    if kind == "name":
        stripped = strip_ws(c)
        return F.when(~is_missing_word(stripped), F.lower(stripped))
    if kind == "text":
        return null_if_missing(c)
    if kind == "int":
        return parse_int(F.when(~is_missing_word(c), c))
    return parse_number(F.when(~is_missing_word(c), c))


def cell_is_missing(raw: str) -> Column:
    """True when ``clean_roster`` treats the raw cell as missing (before any fill)."""
    _, kind, _ = CLEAN_RULES[raw]
    return _typed(raw, kind).isNull()


def clean_roster(roster: DataFrame) -> DataFrame:
    """The cleaned entity table: typed, filled cells and normalised names.

    Rows whose name is missing are dropped; repeated names are kept.
    """
    raw = conform_schema(roster, RAW_COLUMNS)
    cols = []
    for source, (target, kind, fill) in CLEAN_RULES.items():
        value = _typed(source, kind)
        if fill is not None:
            value = F.coalesce(value, F.lit(fill))
        cols.append(value.alias(target))
    return raw.select(*cols).where(F.col("name").isNotNull())


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` (which must be unique).

    Done as ``min(struct(order, ...))`` per key: a hash aggregate with partial
    aggregation, so a hot key is combined before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    kept = df.groupBy(key).agg(best)
    return kept.select(*[F.col(f"_best.{c}").alias(c) if c != key else F.col(key) for c in df.columns])


def first_per_name(entities: DataFrame) -> DataFrame:
    """One entity per normalised name: the earliest exported row."""
    return first_per_key(entities, "name", "entity_id").select(*entities.columns)


def roster_duplicates(entities: DataFrame) -> DataFrame:
    """Names exported more than once, their rows, the kept row and whether they differ."""
    compared = ["cat1", "cat2", "level", *STATS]
    grouped = entities.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("entity_id")).alias("entity_ids"),
        F.min("entity_id").alias("kept_id"),
        F.count_distinct(F.struct(*[F.col(c) for c in compared])).alias("_variants"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "name", "rows", "entity_ids", "kept_id", (F.col("_variants") > 1).alias("differing")
    )


def null_profile(roster: DataFrame) -> DataFrame:
    """Per roster column: null cells, cells treated as missing, and nulls left after cleaning.

    One aggregate over the roster computes all 66 counts, then ``stack`` turns the
    single row into one row per column.
    """
    raw = conform_schema(roster, RAW_COLUMNS)
    kept = _typed("species", "name").isNotNull()
    aggs = []
    for source, (target, kind, fill) in CLEAN_RULES.items():
        value = _typed(source, kind)
        cleaned = F.coalesce(value, F.lit(fill)) if fill is not None else value
        aggs += [
            F.count_if(F.col(source).isNull()).alias(f"{source}__nulls"),
            F.count_if(value.isNull()).alias(f"{source}__missing"),
            F.count_if(kept & cleaned.isNull()).alias(f"{source}__after"),
        ]
    one_row = raw.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__missing`, `{c}__after`" for c in CLEAN_RULES
    )
    return one_row.selectExpr(
        f"stack({len(CLEAN_RULES)}, {stack_args}) as (column, nulls, missing, after_fill)"
    )


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls with per-column defaults; columns the table lacks are skipped.

    The default map is the entity table's: 'None' for cat2, 'Unknown' for the
    text columns, 0 for level and the stats, 0.0 for weight and height.
    """
    if defaults is None:
        defaults = {target: fill for target, _, fill in CLEAN_RULES.values() if fill is not None}
    cols = [
        F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def normalize_keys(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Rows whose ``col``, stripped and lower-cased into ``out`` (default ``col``), is not null."""
    out = out or col
    return df.withColumn(out, normalize_key(F.col(col))).where(F.col(out).isNotNull())


def roster_issues(roster: DataFrame, affinity: DataFrame) -> DataFrame:
    """Cells that cleaning drops, zeroes or ignores: ``(entity_id, column, value, issue)``, with the cell as stored.

    ``missing``: a name without which the row is dropped, or a number that becomes 0. ``not_a_number``: text
    in a numeric column that gives no value. ``unknown_category``: a category that the chart lacks as it is spelt.
    ``wrong_total``: a total that is not the sum of the six stats, if all seven are numbers.
    """
    raw = conform_schema(roster, RAW_COLUMNS)
    issues = {"species": F.when(_typed("species", "name").isNull(), "missing")}
    for source, (_, kind, fill) in CLEAN_RULES.items():
        if kind in ("int", "double"):
            empty = F.lit("missing") if fill is not None else F.lit(None)
            issues[source] = F.when(is_missing_word(source), empty).when(_typed(source, kind).isNull(), "not_a_number")
    stats = sum((_typed(s, "int").cast("long") for s in STATS[1:]), _typed(STATS[0], "int").cast("long"))
    issues["total"] = F.coalesce(issues["total"], F.when(_typed("total", "int") != stats, "wrong_total"))
    for source in ("type1", "type2"):  # those in the chart are taken out below
        issues[source] = F.when(~is_missing_word(source), "unknown_category")
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), i.alias("issue")) for c, i in issues.items()])
    found = raw.select(F.col("entity_index").cast("long").alias("entity_id"), F.inline(F.filter(cells, lambda c: c["issue"].isNotNull())))
    known = affinity.select(F.explode(F.array("src", "dst")).alias("category")).distinct()
    return found.join(known, (F.col("issue") == "unknown_category") & (F.col("value") == F.col("category")), "left_anti")


def merge_export(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Entity tables with one row per name merged by name: the entity columns, ``change`` and ``changed_columns``.

    Values come from ``export``; entities that it lacks stay as stored. A stored entity keeps its ``entity_id``.
    ``change`` is ``new``, ``gone``, ``changed`` or ``same``; ``changed_columns`` names, in order, the columns
    whose values differ, two nulls being equal.
    """
    values = [c for c in ENTITY_COLUMNS if c not in ("entity_id", "name")]
    old = stored.select(F.struct(*ENTITY_COLUMNS).alias("old"))
    new = export.select(F.struct(*ENTITY_COLUMNS).alias("new"))
    both = old.join(new, F.col("old.name") == F.col("new.name"), "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in sorted(values)]))
    gone, added = F.col("new").isNull(), F.col("old").isNull()
    both = both.withColumn("changed_columns", F.when(gone | added, F.array().cast("array<string>")).otherwise(differing))
    change = F.when(added, "new").when(gone, "gone").when(F.size("changed_columns") > 0, "changed").otherwise("same")
    merged = [F.when(gone, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in values]
    keys = [F.coalesce(f"old.{c}", f"new.{c}").alias(c) for c in ("entity_id", "name")]
    return both.select(*keys, *merged, change.alias("change"), "changed_columns")
