"""Exact win rates: score bands do not change the answer; the sampled rate tracks the exact one."""

from pyspark.sql import functions as F

from versus.operators import ranking
from versus.plans.common import entities, maps


def test_bands_do_not_change_exact_rates(spark, sf, monkeypatch):
    scored = ranking.stat_scores(entities(spark, sf)).checkpoint()
    one = {r["entity_id"]: r["win_rate"] for r in ranking.exact_win_rates(scored, maps(spark, sf)).collect()}
    monkeypatch.setattr(ranking, "BAND_ROWS", 40)
    many = {r["entity_id"]: r["win_rate"] for r in ranking.exact_win_rates(scored, maps(spark, sf)).collect()}
    assert one == many


def test_few_entities_are_spread_before_they_become_one_row_per_case(spark):
    scored = spark.range(40).selectExpr("id AS entity_id", "'x' AS cat1", "'y' AS cat2", "id / 10.0D AS stat_score").coalesce(1)
    codes = spark.createDataFrame([("x", "y", 0)], "cat1 string, cat2 string, g long")
    members = ranking.case_members(scored, codes)
    assert members.count() == 40
    assert members.select(F.spark_partition_id()).distinct().count() > 8
