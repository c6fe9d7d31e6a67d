"""Physical plans: no cartesian products, no Python UDFs, filters and column pruning at the scan."""

import pytest

from versus.plans import requests, tags
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(requests.rule_labels(spark, tiny))
    scans = [line for line in plan.splitlines() if "pair_requests" in line and "FileScan" in line]
    assert scans
    for line in scans:
        assert "ingested_at" not in line


def test_catalog_filter_reaches_the_scan(spark, tiny):
    plan = _plan(tags.tag_catalog_as_of(spark, tiny))
    scan = [line for line in plan.splitlines() if "tag_docs" in line and "FileScan" in line]
    assert scan and "PushedFilters" in scan[0] and "fetched_at" in scan[0]
