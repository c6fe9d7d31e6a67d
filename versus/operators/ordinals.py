"""Dense ordinals (0 … n−1) over a total order, without a single-task window.

A global ``row_number()`` moves the whole table into one task. Here the table is
range-partitioned by the order (one distributed sort), each row takes its
partition id and its position inside the partition, the result is checkpointed
so those ids are fixed, and per-partition row counts (one row per partition,
a proven small size) are turned into offsets and broadcast back.

The order must be total (end it with a unique column); then the ordinal depends
only on the values, not on how the input was partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versus.session import scratch_root

_PART = "_ord_part"
_MONO = "_ord_mono"


def dense_ordinal(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """``df`` with a column ``name``: the 0-based position of each row in ``order``."""
    scratch_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MONO))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .select(*df.columns, (F.col("_offset") + local).cast("long").alias(name))
    )


def ordinal_within(df: DataFrame, by: list[str], order: list[Column | str], name: str = "pos") -> DataFrame:
    """0-based position of each row in ``order`` within its group of equal ``by`` values.

    The global ordinal over ``by`` then ``order`` minus the group's start; group
    starts come from per-group counts, so no group is ever gathered into one task.
    """
    ranked = dense_ordinal(df, [*by, *order], name="_global")
    starts = ranked.groupBy(*by).agg(F.min("_global").alias("_start"))
    starts = starts.select(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], "_start")
    cond = [F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
    joined = ranked.join(starts, cond)
    return joined.select(*df.columns, (F.col("_global") - F.col("_start")).alias(name))
