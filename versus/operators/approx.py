"""Approximate summaries computed in one pass with mergeable sketches.

Percentiles use Spark's quantile summaries (``percentile_approx``), distinct
counts use HyperLogLog sketches (``hll_sketch_agg`` / ``hll_union``) so that
per-side sketches merge into the count over both sides without a second scan.
Heavy hitters are found with an exact partial + final count per key: the output
is bounded by the number of distinct keys and a hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / ACCURACY.
ACCURACY = 10_000
# HyperLogLog precision: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14


def percentiles_by(df: DataFrame, by: str, value: str, qs: tuple[float, ...], names: tuple[str, ...]) -> DataFrame:
    """Per group: exact row count and approximate percentiles of ``value``."""
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx(value, list(qs), ACCURACY).alias("_p"),
    )
    return agg.select(by, "requests", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def distinct_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: estimated distinct values of ``a``, of ``b`` and of either (nulls ignored)."""
    sk = df.agg(F.hll_sketch_agg(a, HLL_LG_K).alias("_a"), F.hll_sketch_agg(b, HLL_LG_K).alias("_b"))
    return sk.select(
        F.hll_sketch_estimate("_a").cast("double").alias("distinct_a"),
        F.hll_sketch_estimate("_b").cast("double").alias("distinct_b"),
        F.hll_sketch_estimate(F.hll_union("_a", "_b")).cast("double").alias("distinct_any"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys (nulls ignored) holding at least ``share`` of all rows of ``df``, with their counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("requests_est")).checkpoint(eager=True)
    # The null group stays in the counts so that their sum is the row count of df.
    total = counts.agg(F.sum("requests_est")).first()[0] or 0
    hot = F.col(key).isNotNull() & (F.col("requests_est") >= F.lit(share * total))
    return counts.where(hot).select(key, "requests_est")


def stat_quantiles(entities: DataFrame, stats: tuple[str, ...], qs: tuple[float, ...], names: tuple[str, ...]) -> DataFrame:
    """One row per stat with approximate quantiles, from a single aggregate over the entities."""
    one = entities.agg(*[F.percentile_approx(s, list(qs), ACCURACY).alias(s) for s in stats])
    rows = ", ".join(f"'{s}', " + ", ".join(f"`{s}`[{i}]" for i in range(len(qs))) for s in stats)
    return one.selectExpr(f"stack({len(stats)}, {rows}) as (stat, {', '.join(names)})")
