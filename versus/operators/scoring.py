"""Category affinity and pair scoring.

The affinity chart is a dimension table ``(src, dst, factor)``; a pair not in it
means factor 1. It is reshaped into one row per ``src`` holding a map from
``dst`` to factor. Spark broadcasts that small table by its measured size, so scoring
a pair costs two hash lookups on the pair's own row: no
shuffle of the (large) pair table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Differential weights in stat order: hp, attack, defence, sp_attack, sp_defence, speed.
DIFFERENTIAL_WEIGHTS = (0.3, 0.4, 0.3, 0.2, 0.2, 0.1)
# The three-term form used when predicting single pairs: hp, attack, defence only.
DIFFERENTIAL_WEIGHTS_3 = (0.3, 0.4, 0.3, 0.0, 0.0, 0.0)
STATS = ("hp", "attack", "defence", "sp_attack", "sp_defence", "speed")
# Weighted vote: 0.6·advantage + 0.3·sign(differential) + 0.1·(±1 by speed) > 0.
VOTE_WEIGHTS = (0.6, 0.3, 0.1)


def affinity_maps(affinity: DataFrame) -> DataFrame:
    """``(src, to)``: per attacking category, a map from defending category to factor.

    Repeated ``(src, dst)`` rows are copies and are kept once.
    """
    chart = affinity.select("src", "dst", F.col("factor").cast("double").alias("factor"))
    chart = chart.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).dropDuplicates(["src", "dst"])
    maps = chart.groupBy("src").agg(F.map_from_entries(F.collect_list(F.struct("dst", "factor"))).alias("to"))
    return maps


def _factor(to_map: Column, dst: Column) -> Column:
    return F.coalesce(F.try_element_at(to_map, dst), F.lit(1.0))


def with_factor_maps(df: DataFrame, maps: DataFrame, src_cols: dict[str, str]) -> DataFrame:
    """Attach, for each ``{alias: src column}``, the map of that category's factors."""
    out = df
    for alias, src_col in src_cols.items():
        m = maps.select(F.col("src").alias(f"_{alias}_src"), F.col("to").alias(alias))
        out = out.join(m, out[src_col] == m[f"_{alias}_src"], "left").drop(f"_{alias}_src")
    return out


def with_product(pairs: DataFrame, maps: DataFrame, a: str = "a_", b: str = "b_", name: str = "product") -> DataFrame:
    """Add ``product``: f(a.cat1,b.cat1)·f(a.cat1,b.cat2)·f(a.cat2,b.cat1)·f(a.cat2,b.cat2)."""
    withm = with_factor_maps(pairs, maps, {"_m1": f"{a}cat1", "_m2": f"{a}cat2"})
    return withm.withColumn(name, product_of("_m1", "_m2", f"{b}cat1", f"{b}cat2")).drop("_m1", "_m2")


def product_of(m1: str, m2: str, cat1: str, cat2: str) -> Column:
    """Product of the factors of two categories, given as their maps, against two others."""
    return _factor(F.col(m1), F.col(cat1)) * _factor(F.col(m1), F.col(cat2)) * _factor(F.col(m2), F.col(cat1)) * _factor(F.col(m2), F.col(cat2))


def advantage(product: Column) -> Column:
    """Clipped log2 of the affinity product; a zero product gives −4."""
    return F.when(product == 0, F.lit(-4.0)).otherwise(F.greatest(F.lit(-4.0), F.least(F.lit(4.0), F.log2(product))))


def differential(weights: tuple[float, ...] = DIFFERENTIAL_WEIGHTS, a: str = "a_", b: str = "b_") -> Column:
    """Weighted stat differential Σ w·(a.x − b.x), summed left to right in doubles."""
    terms = [F.lit(float(w)) * (F.col(f"{a}{s}") - F.col(f"{b}{s}")) for w, s in zip(weights, STATS) if w != 0.0]
    return reduce(lambda x, y: x + y, terms)


def vote_label(adv: Column, diff: Column, speed_gap: Column) -> Column:
    """1 if 0.6·advantage + 0.3·sign(differential) + 0.1·(+1 if speed_gap > 0 else −1) > 0."""
    w_adv, w_sign, w_speed = VOTE_WEIGHTS
    s = F.when(speed_gap > 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    vote = F.lit(w_adv) * adv + F.lit(w_sign) * F.signum(diff) + F.lit(w_speed) * s
    return F.when(vote > 0, F.lit(1)).otherwise(F.lit(0))


def with_rule_features(pairs: DataFrame, maps: DataFrame, weights: tuple[float, ...] = DIFFERENTIAL_WEIGHTS) -> DataFrame:
    """Add product, advantage, differential, speed_gap and the vote label to a pair table
    that carries ``a_``/``b_`` categories and stats."""
    scored = with_product(pairs, maps)
    return (
        scored.withColumn("advantage", advantage(F.col("product")))
        .withColumn("differential", differential(weights))
        .withColumn("speed_gap", (F.col("a_speed") - F.col("b_speed")).cast("int"))
        .withColumn("label", vote_label(F.col("advantage"), F.col("differential"), F.col("speed_gap")))
    )


def effectiveness(maps_col: Column, cat1: Column, cat2: Column) -> Column:
    """Factor of one attacking category (given as its factor map) against one or two categories."""
    return _factor(maps_col, cat1) * _factor(maps_col, cat2)
