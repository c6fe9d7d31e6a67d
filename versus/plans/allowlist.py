"""Jobs over stored allow-list documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versus.operators import allowlist, companions, impact
from versus.operators.pairs import resolve_requests
from versus.plans.common import cleaned, entities
from versus.plans.tags import catalog
from versus.session import scratch_path
from versus.sources.sinks import write_csv
from versus.sources.tables import read_affinity, read_allow_docs, read_requests, table_path


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return allowlist.deciding_docs(read_allow_docs(spark, base))


def read_allowlist(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (name, allowed slug) rows, the latest document per name deciding."""
    return allowlist.read_allowlist(read_allow_docs(spark, base))


def filter_allowed_tags(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Each cleaned roster row with only its allowed tags kept, as ``filtered_tags``.

    Every cleaned column plus ``filtered_tags`` is exported as CSV with a header to ``output``,
    or to a new folder below the scratch root; the export refuses to write over the roster's own path.
    """
    rows = cleaned(spark, base)
    filtered = allowlist.filter_allowed(rows, _docs(spark, base))
    write_csv(filtered, output or scratch_path(spark, "filtered-tags"), input_path=table_path(base, "roster"))
    return filtered.select("entity_id", "name", "tags", "filtered_tags")


def allowlist_coverage(spark: SparkSession, base: str, ents: DataFrame | None = None) -> DataFrame:
    """Per entity: deciding status and how many tag tokens the allow-list keeps and removes."""
    ents = ents if ents is not None else entities(spark, base)
    return allowlist.coverage(ents, _docs(spark, base))


def allowlist_violations(spark: SparkSession, base: str) -> DataFrame:
    """Per entity with an allow-list: carried tags it does not allow, with counts."""
    return allowlist.violations(entities(spark, base), _docs(spark, base))


def allowlist_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Per entity: its deciding allow-list document, its latest request, and the document's age in days by then."""
    ents = entities(spark, base)
    documents = read_allow_docs(spark, base).groupBy("species_key").agg(
        F.max_by(F.struct("http_status", "fetched_at"), F.struct("fetched_at", "doc_id")).alias("d")
    )
    resolved = resolve_requests(read_requests(spark, base), ents)
    sides = resolved.select("a_id", "submitted_at").union(resolved.select("b_id", "submitted_at"))
    latest = sides.where("a_id is not null").groupBy(F.col("a_id").alias("entity_id")).agg(F.max("submitted_at").alias("last_request"))
    joined = ents.select("entity_id", "name").join(documents, F.col("name") == F.col("species_key"), "left").join(latest, "entity_id", "left")
    age = (F.unix_micros("last_request") - F.unix_micros("d.fetched_at")) / F.lit(86400e6)
    return joined.select("entity_id", "name", F.col("d.http_status").alias("doc_status"), F.col("d.fetched_at").alias("fetched_at"), "last_request", age.alias("age_days"))


def best_loadout(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """For every entity, the k tags its allow-list permits that hit hardest on average, and whether it carries them."""
    return impact.best_loadout(entities(spark, base), read_allowlist(spark, base), catalog(spark, base), read_affinity(spark, base), k=k)


def suggest_tags(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For every entity, the k allowed tags it lacks that others most often carry together with its own."""
    return companions.suggest_tags(entities(spark, base, ("entity_id", "name", "tags")), read_allowlist(spark, base), catalog(spark, base), k=k)
