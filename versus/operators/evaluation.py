"""Judging labelled, predicted pair tables: accuracy, confusion counts, class reports,
stratified splits and class weights.

All reports reduce the judged table with one partial + final aggregate to a
handful of counts; the report rows are derived from those counts, so no judged
row ever travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versus.functions.hashing import seeded_hash
from versus.operators.ordinals import ordinal_within


def accuracy_by(judged: DataFrame, by: str, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: rows, correct predictions and their share."""
    return judged.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).select(by, "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def _cell_counts(judged: DataFrame, label: str, prediction: str) -> DataFrame:
    cells = [
        F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"n{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ]
    return judged.agg(*cells)


def confusion_matrix(judged: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Exactly four rows (label, prediction, pairs), zero cells included."""
    counts = _cell_counts(judged, label, prediction)
    return counts.selectExpr(
        "stack(4, 0, 0, n00, 0, 1, n01, 1, 0, n10, 1, 1, n11) as (label, prediction, pairs)"
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))


def class_report(judged: DataFrame, label: str = "label", prediction: str = "prediction", with_counts: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class and as macro and weighted averages.

    With ``with_counts``, class rows also carry predicted_0 and predicted_1: how
    many rows of that class were predicted 0 and 1.
    """
    c = _cell_counts(judged, label, prediction)
    n00, n01, n10, n11 = (F.col(x) for x in ("n00", "n01", "n10", "n11"))
    s0, s1 = n00 + n01, n10 + n11
    p0, p1 = _ratio(n00, n00 + n10), _ratio(n11, n01 + n11)
    r0, r1 = _ratio(n00, s0), _ratio(n11, s1)
    metrics = c.select(
        p0.alias("p0"), r0.alias("r0"), s0.alias("s0"), p1.alias("p1"), r1.alias("r1"), s1.alias("s1"),
        n00.alias("c00"), n01.alias("c01"), n10.alias("c10"), n11.alias("c11"),
    )
    metrics = metrics.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1", _f1(F.col("p1"), F.col("r1")))
    tot = F.col("s0") + F.col("s1")

    def wavg(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), tot)

    metrics = metrics.select(
        "*",
        ((F.col("p0") + F.col("p1")) / 2).alias("mp"), ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
        ((F.col("f0") + F.col("f1")) / 2).alias("mf"),
        wavg("p0", "p1").alias("wp"), wavg("r0", "r1").alias("wr"), wavg("f0", "f1").alias("wf"),
        tot.alias("st"),
    )
    if with_counts:
        rows = (
            "stack(4, 'class_0', p0, r0, f0, s0, c00, c01, 'class_1', p1, r1, f1, s1, c10, c11, "
            "'macro avg', mp, mr, mf, st, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), "
            "'weighted avg', wp, wr, wf, st, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)) "
            "as (row, precision, recall, f1, support, predicted_0, predicted_1)"
        )
    else:
        rows = (
            "stack(4, 'class_0', p0, r0, f0, s0, 'class_1', p1, r1, f1, s1, "
            "'macro avg', mp, mr, mf, st, 'weighted avg', wp, wr, wf, st) as (row, precision, recall, f1, support)"
        )
    return metrics.selectExpr(rows)


def stratified_split(df: DataFrame, key: str, label: str = "label", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``df`` with ``split``: per label, exactly round(test_share·n_c) rows (halves up) are 'test'.

    Rows are ordered within their label by a seeded hash of ``key``; the first
    ones go to test. Same seed, same split, however the input is partitioned.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked = ordinal_within(hashed, [label], ["_h", key], name="_p")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    quota = F.floor(F.lit(test_share) * F.col("_n") + F.lit(0.5))
    out = ranked.join(sizes, label).withColumn("split", F.when(F.col("_p") < quota, "test").otherwise("train"))
    return out.drop("_h", "_p", "_n")


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label value: rows and weight n / (classes · rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    # One row of totals: a broadcast join on a constant key keeps the plan free of cartesian products.
    t = F.broadcast(totals.withColumn("_one", F.lit(1)))
    out = counts.withColumn("_one", F.lit(1)).join(t, "_one")
    return out.select(label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))
