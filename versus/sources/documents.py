"""Stored JSON lookup documents: tag catalog lookups, the slug-keyed tag cache, allow-lists.

Each reader uses an explicit schema (no inference pass over the files) and
returns the same columns as the corresponding stored table, so every catalog
and allow-list operator works on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TAG_DOC_SCHEMA = (
    "doc_id long, slug string, fetched_at timestamp, http_status int, name string, "
    "type struct<name:string>, damage_class struct<name:string>, power int, priority int"
)
ALLOW_DOC_SCHEMA = (
    "doc_id long, species_key string, fetched_at timestamp, http_status int, "
    "moves array<struct<move:struct<name:string>>>"
)
CACHE_ENTRY = "struct<exists:boolean, name:string, type:string, damage_class:string, power:int, priority:int>"


def read_tag_documents(spark: SparkSession, path: str) -> DataFrame:
    """Tag lookups stored as JSON lines, one document per lookup."""
    return spark.read.schema(TAG_DOC_SCHEMA).json(path)


def read_allow_documents(spark: SparkSession, path: str) -> DataFrame:
    """Allow-list lookups stored as JSON lines, one document per lookup."""
    return spark.read.schema(ALLOW_DOC_SCHEMA).json(path)


def read_tag_cache(spark: SparkSession, path: str) -> DataFrame:
    """A tag cache file: one JSON object mapping each slug to its verdict.

    Returns catalog rows (slug, found, tag_type, tag_class, power, priority,
    fetched_at); the cache keeps no lookup time, so fetched_at is null. A miss
    carries only ``exists: false`` and its other fields are null.
    """
    text = spark.read.option("wholetext", True).text(path)
    entries = text.select(F.explode(F.from_json("value", f"map<string, {CACHE_ENTRY}>")).alias("slug", "v"))
    found = F.coalesce(F.col("v.exists"), F.lit(False))
    return entries.select(
        "slug", found.alias("found"),
        F.when(found, F.col("v.type")).alias("tag_type"),
        F.when(found, F.col("v.damage_class")).alias("tag_class"),
        F.when(found, F.col("v.power")).alias("power"),
        F.when(found, F.col("v.priority")).alias("priority"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
    )
