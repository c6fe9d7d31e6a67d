"""Approximate summaries of the request log and the entities, and the per-entity scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versus.functions.text import normalize_key
from versus.operators import approx, pairs, ranking
from versus.plans import allowlist, entities as entity_jobs, requests as request_jobs, tags as tag_jobs
from versus.plans.common import entities
from versus.sources.tables import read_requests


def approx_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per channel: distinct requests and approximate 50th, 90th and 99th percentile arrival delay (s)."""
    reqs = pairs.dedupe_requests(read_requests(spark, base), ("request_id", "channel", "submitted_at", "ingested_at"))
    delay = (F.unix_micros("ingested_at") - F.unix_micros("submitted_at")) / F.lit(1e6)
    return approx.percentiles_by(reqs.select("channel", delay.alias("delay")), "channel", "delay", (0.5, 0.9, 0.99), ("p50", "p90", "p99"))


def approx_distinct_names(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct normalised names requested as a, as b and on either side."""
    reqs = read_requests(spark, base).select(normalize_key("a_name").alias("a_key"), normalize_key("b_name").alias("b_key"))
    return approx.distinct_counts(reqs, "a_key", "b_key")


def approx_hot_names(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """First-side names holding at least ``share`` of the distinct requests, with their counts."""
    reqs = pairs.dedupe_requests(read_requests(spark, base), ("request_id", "a_name")).select(normalize_key("a_name").alias("a_key"))
    return approx.heavy_hitters(reqs, "a_key", share)


def approx_stat_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of each cleaned stat over the entities."""
    return approx.stat_quantiles(entities(spark, base), ranking.STATS, (0.25, 0.5, 0.75, 0.99), ("p25", "p50", "p75", "p99"))


def entity_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One row per entity: exact rank and score, role, request demand, request win rate, tags removed."""
    everyone = entities(spark, base)
    ents = everyone.select("entity_id", "name")
    ranked = entity_jobs.rank_entities_exact(spark, base, ents=everyone).select("entity_id", "rank", "score")
    roles = tag_jobs.entity_roles(spark, base, ents=everyone).select("entity_id", "role")
    demand = request_jobs.request_win_rates(spark, base, ents=everyone).select(
        F.col("a_id").alias("entity_id"), F.col("pairs").alias("requests"), "win_rate"
    )
    removed = allowlist.allowlist_coverage(spark, base, ents=everyone).select("entity_id", "removed")
    out = ents
    for part in (ranked, roles, demand, removed):
        out = out.join(part.hint("merge"), "entity_id", "left")
    return out.select(
        "entity_id", "name", "rank", "score", "role",
        F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"), "win_rate", "removed",
    )
