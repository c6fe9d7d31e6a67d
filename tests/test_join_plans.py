"""Tables that grow with the entities are joined by merging, however small they look; they are never sent whole to every task."""

import re

import pytest

from versus.operators import pairs
from versus.plans import common, requests, summaries
from versus.session import parallelism


def broadcast_joins(df) -> list[str]:
    """Left keys of the broadcast joins in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MergeJoin" in plan
    return re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)


def large(keys: list[str]) -> list[str]:
    """Those that are names or ids; categories only look up the chart."""
    return [k for k in keys if re.search(r"(name|key|id)#", k)]


def test_parts_of_a_scorecard_are_joined_without_a_broadcast(spark, tiny):
    assert not large(broadcast_joins(summaries.entity_scorecard(spark, tiny)))


def test_labelled_requests_carry_only_what_the_rule_needs(spark, tiny):
    """Neither the entities' tags are read nor is a name shuffled beside its equal key."""
    plan = common.labelled_request_pairs(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "tags#" not in plan
    assert not [line for line in plan.splitlines() if "Project [" in line and "a_key#" in line and "_a_name#" in line]


def test_names_of_clusters_are_looked_up_without_a_broadcast(spark, tiny):
    assert not broadcast_joins(requests.unresolved_name_clusters(spark, tiny))


def test_matches_get_both_sides_without_a_broadcast(spark):
    ents = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "entity_id long, name string, hp int")
    matches = spark.createDataFrame([(1, 2)], "a_id long, b_id long")
    assert not broadcast_joins(pairs.attach_sides(matches, ents))


def test_requested_names_are_resolved_without_a_broadcast(spark, tiny):
    assert not broadcast_joins(requests.resolve_requests(spark, tiny))


def test_all_pairs_appear_once_where_blocks_meet(spark):
    ents = spark.range(100).selectExpr("id * 3 AS entity_id", "concat('n', id) AS name")
    met = pairs.all_pairs(ents)  # blocks of four
    assert "_bpos" not in met._jdf.queryExecution().executedPlan().toString()
    found = [(r["a_id"], r["b_id"]) for r in met.collect()]
    assert sorted(found) == [(3 * a, 3 * b) for a in range(100) for b in range(a + 1, 100)]


def test_cells_of_pairs_are_spread_over_many_tasks(spark):
    """A task that gets more cells than others must stay a small part of the work."""
    ents = spark.range(100).selectExpr("id AS entity_id", "concat('n', id) AS name")
    plan = pairs.all_pairs(ents)._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(_i#\d+L?, _j#\d+L?, (\d+)\)", plan)]
    assert dealt and min(dealt) >= 16 * parallelism(spark)
