"""Tags: parsing list-valued cells, the tag catalog, verification, categories and roles.

The catalog is built from stored lookups (one verdict per slug, the first one
winning) and is a dimension bounded by the number of distinct tags. Entity tags
are exploded only where a per-token result is wanted; per-entity flags are
reduced with a partial + final aggregate keyed by entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versus.functions.text import slugify, split_tokens, strip_ws

CATALOG_COLUMNS = ("slug", "found", "tag_type", "tag_class", "power", "priority", "fetched_at")

# Substring rules for powerless tags, checked in this order: category, substrings of the slug.
SUBSTRING_RULES = (
    ("physical_setup", ("swords-dance", "dragon-dance", "bulk-up")),
    ("special_setup", ("nasty-plot", "calm-mind", "quiver-dance")),
    ("hazard", ("stealth-rock", "spikes", "toxic-spikes")),
    ("pivot", ("u-turn", "volt-switch", "flip-turn")),
)
CATEGORIES = ("physical_attack", "special_attack", "physical_setup", "special_setup", "hazard", "pivot")
# Roles, first match wins: role name and the flags it needs.
ROLE_RULES = (
    ("Hazard Setter", ("hazard",)),
    ("Pivot", ("pivot",)),
    ("Physical Setup Sweeper", ("physical_setup", "physical_attack")),
    ("Special Setup Sweeper", ("special_setup", "special_attack")),
    ("Physical Attacker", ("physical_attack",)),
    ("Special Attacker", ("special_attack",)),
)
DEFAULT_ROLE = "Balanced"
ROLES = tuple(r for r, _ in ROLE_RULES) + (DEFAULT_ROLE,)


def build_catalog(tag_docs: DataFrame, as_of=None) -> DataFrame:
    """One verdict per slug: its earliest 200 or 404 lookup (then smallest doc_id).

    Lookups with any other status carry no verdict. With ``as_of`` only lookups
    fetched at or before that time count.
    """
    docs = tag_docs.where(F.col("http_status").isin(200, 404))
    if as_of is not None:
        docs = docs.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    first = F.min(
        F.struct(
            "fetched_at", "doc_id", "http_status",
            F.col("type.name").alias("tag_type"), F.col("damage_class.name").alias("tag_class"), "power", "priority",
        )
    ).alias("_v")
    best = docs.groupBy("slug").agg(first)
    found = F.col("_v.http_status") == 200
    return best.select(
        "slug",
        found.alias("found"),
        F.when(found, F.col("_v.tag_type")).alias("tag_type"),
        F.when(found, F.col("_v.tag_class")).alias("tag_class"),
        F.when(found, F.col("_v.power")).cast("int").alias("power"),
        F.when(found, F.col("_v.priority")).cast("int").alias("priority"),
        F.col("_v.fetched_at").alias("fetched_at"),
    )


def merge_catalog(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Stored entries win; only slugs not yet stored are added (a left-anti join)."""
    if existing is None:
        return updates.select(*CATALOG_COLUMNS)
    new = updates.join(existing.select("slug"), "slug", "left_anti")
    return existing.select(*CATALOG_COLUMNS).unionByName(new.select(*CATALOG_COLUMNS))


def parse_tags(rows: DataFrame, key: str = "entity_id", col: str = "tags") -> DataFrame:
    """One row per comma-separated token: (key, pos, token, slug); empty tokens kept."""
    exploded = rows.select(key, F.posexplode(F.split(F.col(col), ",", -1)).alias("pos", "_raw"))
    token = strip_ws(F.col("_raw"))
    return exploded.select(key, F.col("pos").cast("int").alias("pos"), token.alias("token"), slugify(token).alias("slug"))


def tag_vocabulary(entities: DataFrame) -> DataFrame:
    """Distinct non-empty token spellings with the number of entities carrying each."""
    tokens = entities.select("entity_id", F.explode(F.array_distinct(split_tokens(F.col("tags")))).alias("token"))
    tokens = tokens.where(F.col("token") != "")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("entities"))
    return counts.select("token", slugify(F.col("token")).alias("slug"), "entities")


def verify_tags(vocabulary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each spelling looked up by slug; misses (no entry or a 404 verdict) have found false."""
    cat = catalog.select("slug", F.col("found").alias("_found"), "tag_type", "tag_class", "power", "priority")
    joined = vocabulary.join(cat, "slug", "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return joined.select(
        "token", "slug", found.alias("found"),
        *[F.when(found, F.col(c)).alias(c) for c in ("tag_type", "tag_class", "power", "priority")],
    )


def tag_report(verified: DataFrame) -> DataFrame:
    """One row per found slug (tag = slug) and one per unfound spelling (tag = token)."""
    found = verified.where(F.col("found")).groupBy("slug").agg(
        F.first("tag_type").alias("tag_type"), F.first("tag_class").alias("tag_class"), F.first("power").alias("power")
    ).select(F.col("slug").alias("tag"), F.lit(True).alias("found"), "tag_type", "tag_class", "power")
    missing = verified.where(~F.col("found")).select(
        F.col("token").alias("tag"), F.lit(False).alias("found"),
        F.lit(None).cast("string").alias("tag_type"), F.lit(None).cast("string").alias("tag_class"),
        F.lit(None).cast("int").alias("power"),
    ).distinct()
    return found.unionByName(missing)


def report_counts(report: DataFrame) -> DataFrame:
    return report.agg(F.count_if(F.col("found")).alias("valid"), F.count_if(~F.col("found")).alias("invalid"))


def category_of(slug: Column, tag_class: Column, power: Column) -> Column:
    """Attack category from power and class, else the first matching substring group."""
    has_power = power.isNotNull() & (power != 0)
    attack = F.when(tag_class == "physical", F.lit("physical_attack")).when(tag_class == "special", F.lit("special_attack"))
    rules = None
    for category, needles in SUBSTRING_RULES:
        cond = None
        for needle in needles:
            c = slug.contains(needle)
            cond = c if cond is None else (cond | c)
        rules = F.when(cond, F.lit(category)) if rules is None else rules.when(cond, F.lit(category))
    return F.when(has_power, attack).otherwise(rules)


def categorize(catalog: DataFrame) -> DataFrame:
    """Found catalog entries with at most one of six categories."""
    found = catalog.where(F.col("found"))
    return found.select("slug", "tag_class", "power", category_of(F.col("slug"), F.col("tag_class"), F.col("power")).alias("category"))


def role_flags(entities: DataFrame, categories: DataFrame) -> DataFrame:
    """Per entity the six category flags (any token in that category).

    Tokens are exploded, looked up by slug in the (bounded) categorised catalog
    and or-ed per entity; entities without a categorised token get all false.
    """
    tokens = entities.select("entity_id", F.explode(F.transform(split_tokens(F.col("tags")), lambda t: slugify(t))).alias("slug"))
    cats = categories.where(F.col("category").isNotNull()).select("slug", "category")
    hits = tokens.join(cats, "slug")
    flags = hits.groupBy("entity_id").agg(*[F.bool_or(F.col("category") == c).alias(c) for c in CATEGORIES])
    out = entities.join(flags.hint("merge"), "entity_id", "left")
    return out.select(*entities.columns, *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in CATEGORIES])


def role_of() -> Column:
    expr = None
    for role, needs in ROLE_RULES:
        cond = None
        for flag in needs:
            cond = F.col(flag) if cond is None else (cond & F.col(flag))
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr.otherwise(F.lit(DEFAULT_ROLE))


def assign_roles(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Entities with six category flags and their role."""
    return role_flags(entities, categorize(catalog)).withColumn("role", role_of())


def tag_usage(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per slug: entities carrying it, all occurrences, distinct spellings, and whether the catalog knows it."""
    tokens = parse_tags(entities).where(F.col("token") != "")
    usage = tokens.groupBy("slug").agg(
        F.count_distinct("entity_id").alias("entities"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("token").alias("spellings"),
    )
    known = catalog.select("slug", F.col("found").alias("_f"))
    return usage.join(known, "slug", "left").select(
        "slug", "entities", "occurrences", "spellings", F.coalesce(F.col("_f"), F.lit(False)).alias("found")
    )
