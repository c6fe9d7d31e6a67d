"""Jobs over entity tags and the stored tag catalog."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versus.operators import tags
from versus.operators.ordinals import dense_ordinal
from versus.operators.scoring import effectiveness
from versus.plans.common import cleaned, entities, maps
from versus.session import scratch_path, scratch_root
from versus.sources.sinks import write_reports
from versus.sources.tables import read_tag_docs
from versus.streaming.sinks import ATTEMPT, BATCH, attempt_path, finished_attempts

DEFAULT_AS_OF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def catalog(spark: SparkSession, base: str) -> DataFrame:
    """The tag catalog built from the stored lookups."""
    return tags.build_catalog(read_tag_docs(spark, base))


ROLE_COLUMNS = ("entity_id", "name", "cat1", "cat2", "tags", *tags.CATEGORIES, "role")


def read_catalog(spark: SparkSession, path: str) -> DataFrame | None:
    """The catalog stored at ``path``: per slug the entry of the earliest finished part; None if there is none."""
    parts = finished_attempts(spark, path)
    if not parts:
        return None
    rows = spark.read.option("basePath", path).parquet(*parts)
    first = rows.groupBy("slug").agg(F.min_by(F.struct(*tags.CATALOG_COLUMNS), F.struct(BATCH, ATTEMPT)).alias("_v"))
    return first.select("_v.*")


def store_catalog(spark: SparkSession, built: DataFrame, path: str) -> DataFrame:
    """Add to the stored catalog at ``path`` only the slugs it lacks; stored entries never change.

    The catalog is a log of parts. A part counts once it is finished, so a run that fails leaves nothing
    behind that readers see or that stops the next one. Of two runs at the same time, one entry per slug
    counts. Rerunning with the same input adds nothing. Returns the stored catalog.
    """
    stored = read_catalog(spark, path)
    new = built.select(*tags.CATALOG_COLUMNS)
    if stored is not None:
        new = new.join(stored.select("slug"), "slug", "left_anti").select(*tags.CATALOG_COLUMNS)
    if stored is None or not new.isEmpty():
        new.write.parquet(attempt_path(path, len(finished_attempts(spark, path))))
    return read_catalog(spark, path)


def catalog_folder(spark: SparkSession, base: str) -> str:
    """Where the catalog of one folder of inputs is stored unless a job says otherwise."""
    return f"{scratch_root(spark)}/catalogs/{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}"


def build_tag_catalog(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """One verdict per slug from the stored lookups, first verdict winning, found or not.

    The catalog is merged into the table stored at ``output``, or in these inputs' folder
    below the scratch root, and returned from there.
    """
    return store_catalog(spark, catalog(spark, base), output or catalog_folder(spark, base))


def tag_catalog_as_of(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The catalog as it stood at ``as_of``, from the lookups made up to then."""
    return tags.build_catalog(read_tag_docs(spark, base), as_of=as_of)


def parse_tags(spark: SparkSession, base: str) -> DataFrame:
    """One row per tag token of each cleaned roster row, order, repeats and empty tokens kept."""
    return tags.parse_tags(cleaned(spark, base))


def tag_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw tag spellings over the entities, with how many entities carry each."""
    return tags.tag_vocabulary(entities(spark, base))


def verify_tags(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct spelling looked up in the catalog by slug, misses marked."""
    return tags.verify_tags(tags.tag_vocabulary(entities(spark, base)), catalog(spark, base))


def tag_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per found slug and per unknown spelling, with type, class and power."""
    return tags.tag_report(verify_tags(spark, base))


def tag_report_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid and invalid rows of the verification report."""
    return tags.report_counts(tag_report(spark, base))


def categorize_tags(spark: SparkSession, base: str) -> DataFrame:
    """Found catalog tags with at most one of six categories."""
    return tags.categorize(catalog(spark, base))


def assign_roles(spark: SparkSession, base: str, output: str | None = None, catalog_path: str | None = None) -> DataFrame:
    """Each entity's six category flags and its role.

    The role table (every entity column plus role) and the tag report are written below
    ``output``, or below a new folder in the scratch root. The catalog used is merged into the
    one stored at ``catalog_path`` (existing entries win), or where :func:`build_tag_catalog` keeps it.
    """
    ents = entities(spark, base)
    used = store_catalog(spark, catalog(spark, base), catalog_path or catalog_folder(spark, base))
    roles = tags.assign_roles(ents, used)
    report = tags.tag_report(tags.verify_tags(tags.tag_vocabulary(ents), used))
    write_reports(roles.drop(*tags.CATEGORIES), report, output or scratch_path(spark, "roles"))
    return roles.select(*ROLE_COLUMNS)


def entity_roles(spark: SparkSession, base: str, ents: DataFrame | None = None) -> DataFrame:
    """Each entity's six category flags and its role, by the catalog of the stored lookups; writes nothing."""
    return tags.assign_roles(ents if ents is not None else entities(spark, base), catalog(spark, base)).select(*ROLE_COLUMNS)


def role_counts(spark: SparkSession, base: str) -> DataFrame:
    """Entities per role, all seven roles listed."""
    roles = entity_roles(spark, base)
    counts = roles.groupBy("role").agg(F.count(F.lit(1)).alias("entities"))
    names = spark.createDataFrame([(r,) for r in tags.ROLES], "role string")
    return names.join(counts, "role", "left").select("role", F.coalesce(F.col("entities"), F.lit(0)).cast("long").alias("entities"))


def roles_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Entities per (primary category, role) and their share of the category."""
    roles = entity_roles(spark, base)
    counts = roles.groupBy("cat1", "role").agg(F.count(F.lit(1)).alias("entities"))
    # After the aggregate a category holds at most seven rows, so this window is small.
    per_cat = F.sum("entities").over(Window.partitionBy("cat1"))
    return counts.select("cat1", "role", "entities", (F.col("entities") / per_cat).alias("share"))


def tag_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per slug: entities carrying it, occurrences, spellings and catalog knowledge."""
    return tags.tag_usage(entities(spark, base), catalog(spark, base))


def tag_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    """Affinity factor of every found catalog tag against every category combo of the entities.

    Both sides are bounded dimensions; their product is formed by an equi-join
    on a dense combo id rather than a cartesian join.
    """
    combos = entities(spark, base).select("cat1", "cat2").distinct()
    combos = dense_ordinal(combos, [F.col("cat1").asc_nulls_first(), F.col("cat2").asc_nulls_first()], name="g")
    m = combos.count()
    if m == 0:
        return spark.createDataFrame([], "slug string, tag_type string, cat1 string, cat2 string, effectiveness double")
    found = catalog(spark, base).where(F.col("found")).select("slug", "tag_type")
    grid = found.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias("g")).join(combos, "g")
    fm = maps(spark, base).select(F.col("src").alias("_src"), F.col("to").alias("_to"))
    scored = grid.join(fm, grid["tag_type"] == fm["_src"], "left")
    eff = effectiveness(F.col("_to"), F.col("cat1"), F.col("cat2"))
    return scored.select("slug", "tag_type", "cat1", "cat2", eff.alias("effectiveness"))


def tag_power_changes(spark: SparkSession, base: str) -> DataFrame:
    """Slugs whose successful lookups disagree on power, type or class: first and latest verdict.

    The catalog keeps the first verdict; this report shows where later lookups
    would have changed it. One grouped aggregate with map-side combine.
    """
    docs = read_tag_docs(spark, base).where(F.col("http_status") == 200)
    verdict = F.struct(
        F.col("power").alias("power"), F.col("type.name").alias("tag_type"),
        F.col("damage_class.name").alias("tag_class"), F.col("fetched_at").alias("at"),
    )
    order = F.struct("fetched_at", "doc_id")
    grouped = docs.groupBy("slug").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_distinct(F.struct(F.col("power"), F.col("type.name"), F.col("damage_class.name"))).alias("_variants"),
        F.min_by(verdict, order).alias("_first"),
        F.max_by(verdict, order).alias("_last"),
    )
    return grouped.where(F.col("_variants") > 1).select(
        "slug", "lookups",
        F.col("_first.power").alias("first_power"), F.col("_last.power").alias("last_power"),
        F.col("_first.tag_type").alias("first_type"), F.col("_last.tag_type").alias("last_type"),
        F.col("_first.tag_class").alias("first_class"), F.col("_last.tag_class").alias("last_class"),
        F.col("_first.at").alias("first_at"), F.col("_last.at").alias("last_at"),
    )
