"""Pair generation: resolving requested pairs, exhaustive pairs and seeded samplers.

No operator here uses a cross join. Exhaustive and sampled pairs are produced
from dense ordinals: one equi-join on the partner's ordinal, a hashed draw, or on
blocks of neighbouring ordinals fetches the partner. Every
sampler hashes ``(seed, ...)`` values, so its rows do not depend on
partitioning or task order.

Tables with a row per entity are joined with a ``merge`` hint. Spark estimates their size from
compressed files and counts an array as one element, so it would send far too large tables to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versus.functions.hashing import seeded_hash
from versus.functions.text import normalize_key
from versus.operators.ordinals import dense_ordinal, ordinal_within
from versus.session import parallelism

SIDE_COLUMNS = (
    "entity_id", "name", "cat1", "cat2", "level", "hp", "attack", "defence", "sp_attack", "sp_defence", "speed",
    "strikes", "weak1", "weak2",  # present on entities prepared for impact scores
)
# Entities in a block, at most, where all of them meet.
MEETING_ROWS = 2_000


def dedupe_requests(requests: DataFrame, cols: tuple[str, ...] | None = None) -> DataFrame:
    """One row per request_id, keeping ``cols`` (default all; request_id always).

    A redelivered request is an exact copy of the original row, so a plain
    ``distinct`` over the kept columns removes it: a hash aggregate that drops
    copies map-side, cheaper than keeping the first row per id.
    """
    cols = tuple(cols) if cols else tuple(requests.columns)
    if "request_id" not in cols:
        cols = ("request_id", *cols)
    return requests.select(*cols).distinct()


def side(entities: DataFrame, prefix: str, cols=SIDE_COLUMNS) -> DataFrame:
    """Entity columns renamed for one side of a pair (``entity_id`` becomes ``{prefix}id``)."""
    out = []
    for c in cols:
        if c not in entities.columns:
            continue
        target = f"{prefix}id" if c == "entity_id" else f"{prefix}{c}"
        out.append(F.col(c).alias(target))
    return entities.select(*out)


def resolve_requests(requests: DataFrame, entities: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct request with both names normalised and resolved to entity ids.

    Two left equi-joins on the normalised name. The entity table is one row per
    name, so a hot requested name only repeats rows on the request side, whose
    skewed partitions AQE splits.
    """
    raw = ("request_id", "a_name", "b_name", "channel", "submitted_at", *[k for k in keep if k not in ("a_name", "b_name")])
    base = dedupe_requests(requests, raw).select(
        "request_id",
        normalize_key("a_name").alias("a_key"),
        normalize_key("b_name").alias("b_key"),
        "channel",
        "submitted_at",
        *keep,
    )
    keys = entities.select("name", "entity_id").hint("merge")
    a = keys.select(F.col("name").alias("_ak"), F.col("entity_id").alias("a_id"))
    b = keys.select(F.col("name").alias("_bk"), F.col("entity_id").alias("b_id"))
    out = base.join(a, base["a_key"] == a["_ak"], "left").join(b, F.col("b_key") == b["_bk"], "left")
    return out.select(
        "request_id", "a_key", "b_key", "a_id", "b_id",
        F.col("a_id").isNotNull().alias("a_found"),
        F.col("b_id").isNotNull().alias("b_found"),
        "channel", "submitted_at", *keep,
    )


def request_pairs(requests: DataFrame, entities: DataFrame, cols=SIDE_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct requests whose two names both resolve, with both entities' columns as a_*/b_*."""
    base = dedupe_requests(requests, ("request_id", "a_name", "b_name", *keep)).select(
        "request_id",
        normalize_key("a_name").alias("a_key"),
        normalize_key("b_name").alias("b_key"),
        *keep,
    )
    a = side(entities, "a_", cols).withColumnRenamed("a_name", "_a_name").hint("merge")
    b = side(entities, "b_", cols).withColumnRenamed("b_name", "_b_name").hint("merge")
    joined = base.join(a, base["a_key"] == a["_a_name"]).join(b, F.col("b_key") == b["_b_name"])
    # The names equal the keys; taken from these, they are not shuffled twice.
    names = {"_a_name": F.col("a_key").alias("a_name"), "_b_name": F.col("b_key").alias("b_name")}
    return joined.select(*[names.get(c, F.col(c)) for c in joined.columns])


def attach_sides(pairs: DataFrame, entities: DataFrame, cols=SIDE_COLUMNS) -> DataFrame:
    """Join both entities' columns to a table of ``a_id``/``b_id`` pairs."""
    a = side(entities, "a_", cols)
    b = side(entities, "b_", cols)
    drop_a = [c for c in a.columns if c != "a_id" and c in pairs.columns]
    drop_b = [c for c in b.columns if c != "b_id" and c in pairs.columns]
    return pairs.drop(*drop_a, *drop_b).join(a.hint("merge"), "a_id").join(b.hint("merge"), "b_id")


def sample_pairs(entities: DataFrame, draws: int = 10_000, seed: int = 42) -> DataFrame:
    """``draws`` ordered pairs of two different entities, drawn uniformly and independently.

    Draw i takes a = H(seed,'a',i) mod n and b = (a + 1 + H(seed,'b',i) mod (n−1)) mod n
    over the entities' dense ordinals by entity_id.
    """
    spark = entities.sparkSession
    n = entities.count()
    if n < 2:
        raise ValueError("sample_pairs needs at least two entities")
    ranked = dense_ordinal(entities.select("entity_id", "name"), ["entity_id"])
    i = F.col("id")
    a_pos = F.pmod(seeded_hash(seed, "a", i), F.lit(n))
    b_pos = F.pmod(a_pos + 1 + F.pmod(seeded_hash(seed, "b", i), F.lit(n - 1)), F.lit(n))
    d = spark.range(draws).select(i.alias("draw_no"), a_pos.alias("_a"), b_pos.alias("_b"))
    a = ranked.select(F.col("pos").alias("_a"), F.col("entity_id").alias("a_id"), F.col("name").alias("a_name"))
    b = ranked.select(F.col("pos").alias("_b"), F.col("entity_id").alias("b_id"), F.col("name").alias("b_name"))
    return d.join(a.hint("merge"), "_a").join(b.hint("merge"), "_b").select("draw_no", "a_id", "a_name", "b_id", "b_name")


def draw_unordered_pairs(entities: DataFrame, draws: int, seed: int = 42) -> DataFrame:
    """``draws`` different unordered pairs of entities, or all if there are fewer; a has the smaller entity_id.

    The n(n−1)/2 pairs are numbered (0,1), (0,2), (1,2), (0,3), ... by their ordinals. One number is drawn from each of
    ``draws`` equal stretches, and solving for the larger ordinal gives the two entities. So the
    cost is that of the drawn pairs; the others are never formed.
    """
    ranked = dense_ordinal(entities.select("entity_id"), ["entity_id"])
    n = entities.count()
    total = n * (n - 1) // 2
    draws = min(draws, total)
    if not draws:
        return entities.sparkSession.createDataFrame([], "a_id long, b_id long")
    size, larger = divmod(total, draws)  # the first ``larger`` stretches have one number more
    i = F.col("id")
    start = i * size + F.least(i, F.lit(larger))
    number = start + F.pmod(seeded_hash(seed, "pair", i), F.lit(size) + (i < larger).cast("long"))
    drawn = entities.sparkSession.range(draws).select(number.alias("_m"))
    # The square root may be off by one for very large numbers.
    near = drawn.withColumn("_q", F.floor((F.sqrt(F.col("_m") * 8.0 + 1.0) + 1.0) / 2.0))
    first = lambda q: F.shiftright(q * (q - 1), 1)  # number of the first pair whose larger ordinal is q
    q = F.when(first(F.col("_q")) > F.col("_m"), F.col("_q") - 1).when(first(F.col("_q") + 1) <= F.col("_m"), F.col("_q") + 1).otherwise(F.col("_q"))
    placed = near.select("_m", q.alias("_b")).select((F.col("_m") - first(F.col("_b"))).alias("_a"), "_b")
    a, b = (ranked.select(F.col("pos").alias(f"_{x}"), F.col("entity_id").alias(f"{x}_id")) for x in "ab")
    return placed.join(a.hint("merge"), "_a").join(b.hint("merge"), "_b").select("a_id", "b_id")


def hash_order(entities: DataFrame, seed: int, *salt) -> DataFrame:
    """Entities with ``pos``: their place in a seeded uniformly random order."""
    h = seeded_hash(seed, *salt, F.col("entity_id"))
    return dense_ordinal(entities.withColumn("_h", h), ["_h", "entity_id"]).drop("_h")


def meet_opponents(entities: DataFrame, k: int = 500, seed: int = 42) -> DataFrame:
    """Each entity with min(k, n−1) distinct other entities: all columns of both, as ``a_*`` and ``b_*``.

    Entities are placed on a ring in seeded random order; an entity's opponents
    are the next k' places. That makes n·k' rows, no self pair and no repeat;
    at k' = n−1 every other entity appears. The ring is cut into blocks of k' places. An entity
    goes to its own block, and as an opponent to the one or two blocks that it is met from. So
    some 3n rows are shuffled, and the pairs appear inside the blocks.
    """
    n = entities.count()
    k2 = max(0, min(k, n - 1))
    ring = hash_order(entities, seed)
    if not k2:
        ring = ring.limit(0)
    size = max(k2, 1)
    block = lambda place: F.floor(place / size).cast("long")
    a = ring.select(*[F.col(c).alias(f"a_{c}") for c in entities.columns], F.col("pos").alias("_p"), block(F.col("pos")).alias("_block"))
    # The first k' places come again after the last one, for those near the end.
    places = F.when(F.col("pos") < k2, F.array(F.col("pos"), F.col("pos") + n)).otherwise(F.array("pos"))
    b = ring.select(*[F.col(c).alias(f"b_{c}") for c in entities.columns], F.explode(places).alias("_q")).where(F.col("_q") > 0)
    met = F.sequence(block(F.greatest(F.col("_q") - k2, F.lit(0))), block(F.least(F.col("_q"), F.lit(n)) - 1))
    b = b.select("*", F.explode(met).alias("_block"))
    ahead = F.col("_q") - F.col("_p")
    return a.join(b, "_block").where((ahead >= 1) & (ahead <= k2)).drop("_block", "_p", "_q")


def sample_opponents(entities: DataFrame, k: int = 500, seed: int = 42) -> DataFrame:
    """(a_id, a_name, b_id, b_name): each entity with min(k, n−1) distinct other entities as opponents."""
    met = meet_opponents(entities.select("entity_id", "name"), k, seed)
    return met.select(F.col("a_entity_id").alias("a_id"), "a_name", F.col("b_entity_id").alias("b_id"), "b_name")


def meet_all(entities: DataFrame, block_by: str | None = None) -> DataFrame:
    """Every unordered pair of distinct entities once: all columns of both, as ``a_*`` and ``b_*``; a has the smaller entity_id.

    With ``block_by``, only pairs with equal (non-null) values of that column. In the order of their
    ids the entities are cut into blocks, and each two blocks meet in a cell. An entity goes to the
    cells of its block, where the pairs appear. So each entity is shuffled once a block, not once a pair.
    """
    keys = [block_by] if block_by else []
    n = entities.count()
    size = max(1, min(MEETING_ROWS, n // 24))
    block = lambda place: F.floor(place / size).cast("long")
    if block_by:
        ranked = ordinal_within(entities.where(F.col(block_by).isNotNull()), keys, ["entity_id"])
        last = ranked.groupBy(block_by).agg(block(F.max("pos")).alias("_last"))
        ranked = ranked.join(last, block_by)
    else:
        ranked = dense_ordinal(entities, ["entity_id"]).withColumn("_last", block(F.lit(n - 1)))
    own = block(F.col("pos"))
    met = {
        "a": [own.alias("_i"), F.explode(F.sequence(own, F.col("_last"))).alias("_j")],
        "b": [F.explode(F.sequence(F.lit(0).cast("long"), own)).alias("_i"), own.alias("_j")],
    }
    cell = [*[f"_{k}" for k in keys], "_i", "_j"]
    # Cells are dealt out by a hash: with few tasks, some get far more cells than others and end late.
    tasks = 16 * parallelism(entities.sparkSession)
    a, b = (
        ranked.select(*[F.col(k).alias(f"_{k}") for k in keys], *[F.col(c).alias(f"{x}_{c}") for c in entities.columns], F.col("pos").alias(f"_{x}"), *met[x])
        .repartition(tasks, *cell).hint("merge")
        for x in "ab"
    )
    return a.join(b, cell).where(F.col("_a") < F.col("_b")).drop(*cell, "_a", "_b")


def all_pairs(entities: DataFrame, block_by: str | None = None) -> DataFrame:
    """(a_id, a_name, b_id, b_name): every unordered pair of :func:`meet_all`, and the shared ``block_by`` if there is one."""
    keys = [block_by] if block_by else []
    met = meet_all(entities.select("entity_id", "name", *keys), block_by)
    return met.select(
        F.col("a_entity_id").alias("a_id"), "a_name", F.col("b_entity_id").alias("b_id"), "b_name", *[F.col(f"a_{k}").alias(k) for k in keys]
    )


def pair_off(entities: DataFrame, seed: int = 42, *salt) -> DataFrame:
    """Entities in seeded random order, neighbours paired: positions 2i (a) and 2i+1 (b).

    With an odd count the last entity sits out. Extra ``salt`` values give
    independent orders (for example one per bracket round).
    """
    ordered = hash_order(entities, seed, *salt)
    match = F.floor(F.col("pos") / 2).cast("long")
    a = ordered.where(F.col("pos") % 2 == 0).select(match.alias("match_no"), *[F.col(c).alias(f"a_{c}") for c in entities.columns])
    b = ordered.where(F.col("pos") % 2 == 1).select(match.alias("match_no"), *[F.col(c).alias(f"b_{c}") for c in entities.columns])
    out = a.join(b, "match_no")
    return out.withColumnRenamed("a_entity_id", "a_id").withColumnRenamed("b_entity_id", "b_id")


def sample_entities(entities: DataFrame, k: int = 2, seed: int = 42) -> DataFrame:
    """k distinct entities, each k-set equally likely: the k smallest seeded hashes.

    A distributed top-k (``TakeOrderedAndProject``): each task keeps its k best.
    """
    return sample_rows(entities.select("entity_id", "name"), "entity_id", k, seed)


def sample_rows(df: DataFrame, key: str, k: int = 1, seed: int = 42) -> DataFrame:
    """k rows picked uniformly at random: the k smallest seeded hashes of ``key`` (unique)."""
    h = seeded_hash(seed, F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(k).drop("_h")
