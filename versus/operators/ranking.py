"""Stat scores, win rates and rankings of entities.

``exact_win_rates`` compares every entity with every other one without forming
the n² pairs. Whether a beats b depends on b only through b's category case
(see :func:`category_cases`) and stat score: a beats b iff s_b < s_a + 1.5·advantage(a, b),
and the advantage is fixed per pair of cases. So each entity asks, for each
case G present, "how many members of G score below my threshold for G?".
Those n·m counting queries (m = number of cases) are answered by one sort:
queries and members are unioned, partitioned by (case, score band) and
ordered by value, and a running count of members gives each query's answer;
per-band prefix counts complete it. The work is O(n·m log n) instead of O(n²).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versus.operators.ordinals import dense_ordinal
from versus.operators.pairs import meet_opponents
from versus.operators.scoring import advantage, product_of, with_factor_maps, with_product
from versus.session import parallelism

STATS = ("hp", "attack", "defence", "sp_attack", "sp_defence", "speed")
# Stat weights in stat order; under z-scoring positive weights cancel out.
STAT_WEIGHTS = (0.8, 1.0, 0.9, 1.0, 0.9, 1.2)
# Win rule: a beats b if 0.6·advantage + 0.4·(stat_score_a − stat_score_b) > 0.
WIN_WEIGHTS = (0.6, 0.4)
# Final score: 0.7·win_rate + 0.3·stat_score.
SCORE_WEIGHTS = (0.7, 0.3)
# Members and thresholds per score band in the counting sort of exact_win_rates.
BAND_ROWS = 200_000
# The win rule solved for b's score: s_b < s_a + (0.6 / 0.4)·advantage, with 0.6 / 0.4 = 1.5.
THRESHOLD_SLOPE = 1.5


def stat_scores(entities: DataFrame, weights: tuple[float, ...] = STAT_WEIGHTS) -> DataFrame:
    """Entities with z_<stat> for the six stats and stat_score, their mean.

    Each weighted stat is standardised by its mean and population deviation
    over all entities (0 when the deviation is 0). The twelve moments come from
    one aggregate and enter the projection as constants.
    """
    weighted = {s: F.lit(float(w)) * F.col(s) for s, w in zip(STATS, weights)}
    moments = entities.agg(
        *[F.avg(weighted[s]).alias(f"m_{s}") for s in STATS],
        *[F.stddev_pop(weighted[s]).alias(f"d_{s}") for s in STATS],
    ).first()
    zs = {}
    for s in STATS:
        mean, dev = moments[f"m_{s}"], moments[f"d_{s}"]
        if dev is None or dev == 0.0:
            zs[s] = F.lit(0.0)
        else:
            zs[s] = (weighted[s] - F.lit(mean)) / F.lit(dev)
    total = zs[STATS[0]]
    for s in STATS[1:]:
        total = total + zs[s]
    return entities.select(
        "*", *[zs[s].alias(f"z_{s}") for s in STATS], (total / F.lit(6.0)).alias("stat_score")
    )


def beats(adv, score_a, score_b):
    """The win rule as a column: 0.6·advantage + 0.4·(score_a − score_b) > 0."""
    w_adv, w_stat = WIN_WEIGHTS
    return (F.lit(w_adv) * adv + F.lit(w_stat) * (score_a - score_b)) > 0


def sampled_win_rates(scored: DataFrame, maps: DataFrame, k: int = 500, seed: int = 42) -> DataFrame:
    """Share of min(k, n−1) random opponents that each entity beats: ``(entity_id, win_rate)``.

    ``scored`` carries entity_id, cat1, cat2 and stat_score. The opponents are those of
    :func:`~versus.operators.pairs.sample_opponents`. Each entity takes its score and factors along to where it
    meets them, so the pairs are counted where they arise.
    """
    sides = with_factor_maps(scored.select("entity_id", "cat1", "cat2", "stat_score"), maps, {"m1": "cat1", "m2": "cat2"})
    met = meet_opponents(sides, k, seed)
    won = beats(advantage(product_of("a_m1", "a_m2", "b_cat1", "b_cat2")), F.col("a_stat_score"), F.col("b_stat_score"))
    return met.groupBy(F.col("a_entity_id").alias("entity_id")).agg(F.avg(won.cast("double")).alias("win_rate"))


def category_cases(scored: DataFrame, maps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The category pairs present as ``(cat1, cat2, g)``, and the advantage between cases as ``(ga, gb, adv)``.

    A case ``g`` is what the chart can tell apart: categories that it lacks all act alike, and the
    order of the two does not matter. So the number of cases depends on the chart alone, however
    many spellings the entities carry.
    """
    known = maps.select(F.explode(F.concat(F.array("src"), F.map_keys("to"))).alias("k")).distinct()
    present = scored.select("cat1", "cat2").distinct()
    for i in "12":
        k = known.select(F.col("k").alias(f"_k{i}"))
        present = present.join(k, F.col(f"cat{i}") == F.col(f"_k{i}"), "left")
    both = F.sort_array(F.array("_k1", "_k2"))
    present = present.select("cat1", "cat2", both[0].alias("_lo"), both[1].alias("_hi")).checkpoint(eager=True)
    order = [F.col("lo").asc_nulls_first(), F.col("hi").asc_nulls_first()]
    cases = dense_ordinal(present.select(F.col("_lo").alias("lo"), F.col("_hi").alias("hi")).distinct(), order, name="g").checkpoint(eager=True)
    same = F.col("_lo").eqNullSafe(F.col("lo")) & F.col("_hi").eqNullSafe(F.col("hi"))
    codes = present.join(cases, same).select("cat1", "cat2", "g")

    # Every ordered pair of cases: at most a few hundred squared, whatever the number of entities.
    a = cases.select(F.col("g").alias("ga"), F.col("lo").alias("a_cat1"), F.col("hi").alias("a_cat2"))
    b = cases.select(F.col("g").alias("gb"), F.col("lo").alias("b_cat1"), F.col("hi").alias("b_cat2"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cases.count() - 1).cast("long"))).alias("gb")
    grid = with_product(a.select("*", others).join(b, "gb"), maps)
    return codes, grid.select("ga", "gb", advantage(F.col("product")).alias("adv")).checkpoint(eager=True)


def with_case(scored: DataFrame, codes: DataFrame) -> DataFrame:
    """``scored`` with the case ``g`` of its two categories."""
    c = codes.select("g", F.col("cat1").alias("_c1"), F.col("cat2").alias("_c2"))
    return scored.join(c, F.col("cat1").eqNullSafe(F.col("_c1")) & F.col("cat2").eqNullSafe(F.col("_c2"))).drop("_c1", "_c2")


def case_members(scored: DataFrame, codes: DataFrame) -> DataFrame:
    """``(entity_id, g, s)``: each entity's case and stat score, stored and spread over all tasks.

    The rows are few and short, but each becomes one per case, so they must not share a task.
    """
    members = with_case(scored, codes).select("entity_id", "g", F.col("stat_score").alias("s"))
    return members.repartition(4 * parallelism(scored.sparkSession), "entity_id").checkpoint(eager=True)


def exact_win_rates(scored: DataFrame, maps: DataFrame) -> DataFrame:
    """Share of all n−1 other entities each entity beats: ``(entity_id, win_rate)``.

    Null when there is no other entity. See the module notes for the method.
    """
    n = scored.count()
    if n == 0:
        return scored.sparkSession.createDataFrame([], "entity_id long, win_rate double")
    codes, grid = category_cases(scored, maps)
    members = case_members(scored, codes)
    cases = grid.select(F.col("ga").alias("g")).distinct()
    m = cases.count()
    # One counting query per (entity, case): members of the case scoring below t. The grid's size depends on the chart alone.
    queries = members.select("entity_id", F.col("g").alias("ga"), F.col("s").alias("sa")).join(F.broadcast(grid), "ga").select(
        "entity_id", F.col("gb").alias("g"), F.col("ga").alias("own"), "adv",
        (F.col("sa") + F.lit(THRESHOLD_SLOPE) * F.col("adv")).alias("v"),
    )

    data = members.select(
        "g", F.col("s").alias("v"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("entity_id"),
        F.lit(None).cast("long").alias("own"), F.lit(None).cast("double").alias("adv"),
    )
    union = data.unionByName(queries.select("g", "v", F.lit(0).alias("kind"), "entity_id", "own", "adv"))
    # Equal-frequency bands over members and query thresholds together bound the size of each
    # partition of the counting sort, including thresholds shifted beyond every member's score.
    bands = 1 + n * (m + 1) // BAND_ROWS
    cuts = sorted(set(union.approxQuantile("v", [i / bands for i in range(1, bands)], 0.1 / bands))) if bands > 1 else []
    union = _with_band(union, cuts)

    # Members of case g in bands strictly below each band: a dense (g, band) table.
    per_band = union.where(F.col("kind") == 1).groupBy("g", "band").agg(F.count(F.lit(1)).alias("_c"))
    dense = cases.select("g", F.explode(F.sequence(F.lit(0), F.lit(len(cuts)))).alias("band"))
    lower = Window.partitionBy("g").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    below = dense.join(per_band, ["g", "band"], "left").select(
        "g", "band", F.coalesce(F.sum(F.coalesce(F.col("_c"), F.lit(0))).over(lower), F.lit(0)).alias("_below")
    )

    # Running count of members before each query inside its (g, band) partition. At equal
    # values queries sort first, so a member scoring exactly t is not counted.
    run = Window.partitionBy("g", "band").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = union.select("*", F.sum("kind").over(run).alias("_within")).where(F.col("kind") == 0)
    counted = counted.join(below, ["g", "band"], "left")
    # An entity sits in its own case and would "beat itself" exactly when adv(own, own) > 0.
    itself = F.when((F.col("g") == F.col("own")) & (F.col("adv") > 0), 1).otherwise(0)
    beaten = F.coalesce(F.col("_below"), F.lit(0)) + F.col("_within") - itself
    wins = counted.groupBy("entity_id").agg(F.sum(beaten).alias("wins"))
    rate = F.col("wins") / F.lit(float(n - 1)) if n > 1 else F.lit(None).cast("double")
    return wins.select("entity_id", rate.alias("win_rate"))


def best_counters(scored: DataFrame, maps: DataFrame, k: int = 5, decimals: int = 9) -> DataFrame:
    """The ``k`` entities that beat each entity by the widest margin.

    Returns ``(entity_id, name, rank, counter_id, counter_name, advantage, margin)``. Margins are
    compared rounded to ``decimals``, ties go to the smaller ``counter_id``. Against one case of
    categories, the best counters are the same for all its members but for the member itself, so
    the k + 1 best are found per case (with all that could tie with the last) and only those meet
    the entities.
    """
    if scored.isEmpty():
        return scored.sparkSession.createDataFrame([], "entity_id long, name string, rank long, counter_id long, counter_name string, advantage double, margin double")
    w_adv, w_stat = WIN_WEIGHTS
    slack = 3 * 10.0**-decimals
    codes, grid = category_cases(scored, maps)
    members = with_case(scored, codes).select("entity_id", "name", "g", F.col("stat_score").alias("s"))

    def leaders(rows: DataFrame, by: str, value: str) -> DataFrame:
        """Per ``by``, the k + 1 rows with the highest ``value`` and those within ``slack`` of the last."""
        order = Window.partitionBy(by).orderBy(F.col(value).desc(), "entity_id")
        last = rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k + 1)
        last = last.groupBy(F.col(by).alias("_by")).agg(F.min(value).alias("_last"))
        return rows.join(last, F.col(by) == F.col("_by")).where(F.col(value) >= F.col("_last") - slack).drop("_by", "_last")

    # Of equal scores in one case only the k + 1 smallest ids can place.
    equal = Window.partitionBy("g", "s").orderBy("entity_id")
    distinct = members.withColumn("_r", F.row_number().over(equal)).where(F.col("_r") <= k + 1).drop("_r")
    best = leaders(distinct, "g", "s").withColumnRenamed("g", "ga").join(grid, "ga")
    best = leaders(best.withColumn("v", F.lit(w_adv) * F.col("adv") + F.lit(w_stat) * F.col("s")), "gb", "v")
    best = best.select(F.col("gb").alias("g"), F.col("entity_id").alias("counter_id"), F.col("name").alias("counter_name"), F.col("s").alias("_cs"), F.col("adv").alias("advantage"))

    margin = F.lit(w_adv) * F.col("advantage") + F.lit(w_stat) * (F.col("_cs") - F.col("s"))
    met = members.join(best, "g").where(F.col("entity_id") != F.col("counter_id")).withColumn("margin", margin).where("margin > 0")
    order = Window.partitionBy("entity_id").orderBy(F.round("margin", decimals).desc(), "counter_id")
    ranked = met.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    return ranked.select("entity_id", "name", "rank", "counter_id", "counter_name", "advantage", "margin")


def _with_band(df: DataFrame, cuts: list[float]) -> DataFrame:
    """``df`` with ``band``: the number of cut points at or below ``v`` (a JVM binary search)."""
    if not cuts:
        return df.withColumn("band", F.lit(0))
    bucketizer = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="v", outputCol="_band")
    return bucketizer.transform(df).withColumn("band", F.col("_band").cast("int")).drop("_band")


def rank_by_score(scored: DataFrame, decimals: int = 9) -> DataFrame:
    """``rank`` 1…n by score rounded to ``decimals`` descending, ties by entity_id."""
    order = [F.round(F.col("score"), decimals).desc_nulls_last(), F.col("entity_id").asc()]
    return dense_ordinal(scored, order, name="_pos").withColumn("rank", F.col("_pos") + 1).drop("_pos")


def blend_score(win_rate, stat_score):
    w_win, w_stat = SCORE_WEIGHTS
    return F.lit(w_win) * win_rate + F.lit(w_stat) * stat_score


def top_k(df: DataFrame, score: str, k: int = 20, key: str = "entity_id") -> DataFrame:
    """The k rows with the highest ``score`` (ties by ``key``), numbered 1…k in ``rank``.

    A distributed top-k: each task keeps its k best rows and only those meet
    for the final ordering, so at most k rows are numbered in one window.
    """
    order = [F.col(score).desc_nulls_last(), F.col(key).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
