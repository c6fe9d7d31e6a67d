"""Allow-lists: which tags each entity may carry, from stored lookup documents.

Per name the latest document decides (``max_by`` over (fetched_at, doc_id), a
partial + final aggregate). Its allowed slugs stay an array in the deciding row,
so filtering an entity's tags is a per-row array operation after one equi-join
on the name: the token lists are never exploded and shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versus.functions.text import split_tokens, token_slugs

# How tag tokens are compared with allowed names: "slug" lower-cases and hyphenates spaces
# (the catalog's key); "strip" lower-cases and deletes spaces, for lists keyed that way.
NORMALIZATIONS = ("slug", "strip")


def normalized_tokens(tags: Column, normalize: str = "slug") -> Column:
    """The comma-separated tags as an array of comparable tokens."""
    if normalize == "slug":
        return token_slugs(tags)
    if normalize == "strip":
        return F.transform(split_tokens(tags), lambda t: F.replace(F.lower(t), F.lit(" "), F.lit("")))
    raise ValueError(f"normalize must be one of {NORMALIZATIONS}")


def deciding_docs(allow_docs: DataFrame) -> DataFrame:
    """``(species_key, doc_status, allowed)``: the latest document per name and its allowed slugs.

    ``allowed`` is the distinct non-empty move names for status 200, empty otherwise.
    """
    latest = allow_docs.groupBy("species_key").agg(
        F.max_by(F.struct("http_status", "moves"), F.struct("fetched_at", "doc_id")).alias("_d")
    )
    names = F.transform(F.coalesce(F.col("_d.moves"), F.array()), lambda m: m["move"]["name"])
    names = F.array_distinct(F.filter(names, lambda x: x.isNotNull() & (x != "")))
    status = F.col("_d.http_status")
    allowed = F.when(status == 200, names).otherwise(F.array().cast("array<string>"))
    return latest.select("species_key", status.alias("doc_status"), allowed.alias("allowed"))


def read_allowlist(allow_docs: DataFrame) -> DataFrame:
    """Distinct ``(species_key, slug)`` rows of each name's deciding document."""
    docs = deciding_docs(allow_docs)
    return docs.select("species_key", F.explode("allowed").alias("slug"))


def with_allowed(rows: DataFrame, docs: DataFrame, normalize: str = "slug") -> DataFrame:
    """Rows (with ``name`` and ``tags``) plus ``doc_status``, ``allowed`` and their ``tokens``."""
    d = docs.withColumnRenamed("species_key", "_key")
    joined = rows.join(d.hint("merge"), rows["name"] == d["_key"], "left").drop("_key")
    return joined.withColumn("allowed", F.coalesce(F.col("allowed"), F.array().cast("array<string>"))).withColumn(
        "tokens", normalized_tokens(F.col("tags"), normalize)
    )


def _kept(tokens: Column, allowed: Column) -> Column:
    return F.filter(tokens, lambda t: F.array_contains(allowed, t))


def filter_allowed(rows: DataFrame, docs: DataFrame, normalize: str = "slug") -> DataFrame:
    """Rows with ``filtered_tags``: allowed tokens in input order with repeats, joined by ', '."""
    joined = with_allowed(rows, docs, normalize)
    filtered = F.array_join(_kept(F.col("tokens"), F.col("allowed")), ", ")
    return joined.withColumn("filtered_tags", filtered).drop("doc_status", "allowed", "tokens")


def coverage(entities: DataFrame, docs: DataFrame) -> DataFrame:
    """Per entity: deciding status, token count, tokens kept by the allow-list and removed."""
    joined = with_allowed(entities, docs)
    tokens = F.size("tokens").cast("long")
    kept = F.size(_kept(F.col("tokens"), F.col("allowed"))).cast("long")
    return joined.select(
        "entity_id", "name", F.col("doc_status").cast("int").alias("doc_status"),
        tokens.alias("tokens"), kept.alias("kept"), (tokens - kept).alias("removed"),
    )


def violations(entities: DataFrame, docs: DataFrame) -> DataFrame:
    """Per entity with an allow-list (status 200): each distinct disallowed non-empty token and its count."""
    joined = with_allowed(entities, docs).where(F.col("doc_status") == 200)
    bad = F.filter(F.col("tokens"), lambda t: (t != "") & ~F.array_contains(F.col("allowed"), t))
    exploded = joined.select("entity_id", "name", F.explode(bad).alias("token"))
    return exploded.groupBy("entity_id", "name", "token").agg(F.count(F.lit(1)).alias("occurrences"))
