"""Inputs shared by the named jobs: cleaned entities, affinity maps, resolved pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versus.operators.clean import clean_roster, first_per_name
from versus.operators.pairs import request_pairs
from versus.operators.scoring import affinity_maps, with_rule_features
from versus.session import scratch_root
from versus.sources.tables import read_affinity, read_requests, read_roster

# What it takes to tell which entity a name means.
NAMED = ("entity_id", "name")
# What the rule label and the pair features depend on.
RULE_COLUMNS = (*NAMED, "cat1", "cat2", "hp", "attack", "defence", "sp_attack", "sp_defence", "speed")


def cleaned(spark: SparkSession, base: str) -> DataFrame:
    return clean_roster(read_roster(spark, base))


def entities(spark: SparkSession, base: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The entity set every pair and ranking job uses: one row per name, with ``columns`` or all.

    Materialised once into the checkpoint folder, so a job that uses it several
    times (both sides of a pair, strike profiles, rankings) reads the stored
    rows instead of scanning and aggregating the roster again each time.
    """
    scratch_root(spark)
    rows = cleaned(spark, base)
    return first_per_name(rows.select(*columns) if columns else rows).checkpoint(eager=True)


def maps(spark: SparkSession, base: str) -> DataFrame:
    return affinity_maps(read_affinity(spark, base))


def labelled_request_pairs(spark: SparkSession, base: str, keep: tuple[str, ...] = (), ents: DataFrame | None = None) -> DataFrame:
    """Resolved request pairs with product, advantage, differential, speed gap and vote label."""
    ents = ents if ents is not None else entities(spark, base, RULE_COLUMNS)
    pairs = request_pairs(read_requests(spark, base), ents, keep=keep)
    return with_rule_features(pairs, maps(spark, base))
