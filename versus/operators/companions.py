"""Tags that go together: which allowed tags fit an entity best, judged by what the others carry.

Similarities are kept per tag as an array over all tags, indexed by their number. Their size depends on the
catalog alone. Scoring a candidate is then a few array lookups on its own row, with no row per pair of tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versus.functions.text import token_slugs
from versus.operators.ordinals import dense_ordinal


def tag_similarity(carried: DataFrame, codes: DataFrame) -> DataFrame:
    """``(s, near)``: for tag number ``s`` its cosine to every tag, 0 to itself, in the order of their numbers.

    ``carried`` has per entity the sorted numbers of its tags in ``own``; ``codes`` has the number ``s``
    of each tag and its carriers ``n``. The cosine of two tags is carriers of both / √(carriers · carriers).
    """
    m = codes.count()
    firsts = carried.select("own", F.explode("own").alias("s"))
    together = firsts.select("s", F.explode(F.filter("own", lambda t: t > F.col("s"))).alias("t")).groupBy("s", "t").agg(F.count(F.lit(1)).alias("both"))
    together = together.union(together.select("t", "s", "both"))
    grid = codes.select("s", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, m - 1)).cast("long"))).alias("t"))
    grid = grid.join(codes.select(F.col("s").alias("t"), F.col("n").alias("n2")), "t").join(together, ["s", "t"], "left")
    cosine = F.coalesce(F.col("both") / F.sqrt(F.col("n") * F.col("n2")), F.lit(0.0))
    near = grid.groupBy("s").agg(F.sort_array(F.collect_list(F.struct("t", cosine.alias("w")))).alias("near"))
    return near.select("s", F.col("near.w").alias("near"))


def suggest_tags(entities: DataFrame, allowed: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` allowed tags that each entity lacks and that fit its own best: ``(entity_id, name, rank, slug, score)``.

    ``allowed`` has rows (species_key, slug). The score is the mean similarity to the tags carried; tags that score 0,
    that nobody carries or that the catalog has not found are left out, as are entities without a known tag.
    Scores are compared rounded to 9 decimals, ties go to the first slug.
    """
    found = catalog.where("found").select("slug").distinct()
    tags = entities.select("entity_id", F.explode(F.array_distinct(token_slugs(F.col("tags")))).alias("slug")).join(found, "slug")
    codes = dense_ordinal(tags.groupBy("slug").agg(F.count(F.lit(1)).alias("n")), ["slug"], name="s").checkpoint(eager=True)
    carried = tags.join(codes, "slug").groupBy("entity_id").agg(F.sort_array(F.collect_list("s")).alias("own")).checkpoint(eager=True)
    near = tag_similarity(carried, codes)

    owners = entities.select("entity_id", "name").join(carried, "entity_id")
    candidates = owners.join(allowed, F.col("name") == F.col("species_key")).join(codes, "slug").where(~F.array_contains("own", F.col("s")))
    total = F.aggregate("own", F.lit(0.0), lambda x, t: x + F.get("near", t.cast("int")))
    scored = candidates.join(near, "s").select("entity_id", "name", "slug", (total / F.size("own")).alias("score")).where("score > 0")
    order = Window.partitionBy("entity_id").orderBy(F.round("score", 9).desc(), "slug")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    return ranked.select("entity_id", "name", "rank", "slug", "score")
