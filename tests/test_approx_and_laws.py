"""Jobs without an exact SQL statement: checked against brute force or by their laws."""

import os

import duckdb
import pytest
from versus.plans import summaries as Y


def _con(base):
    con = duckdb.connect()
    for t in ("roster", "pair_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _rank_within(values, v):
    """Fractions of values below and at-or-below v."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below / n, upto / n


def _close_rank(values, v, q, tol=0.01):
    lo, hi = _rank_within(values, v)
    return lo - tol <= q <= hi + tol


def test_approx_arrival_delay(spark, sf):
    got = {r["channel"]: r for r in Y.approx_arrival_delay(spark, sf).collect()}
    con = _con(sf)
    rows = con.sql(
        "SELECT channel, epoch_us(ingested_at) - epoch_us(submitted_at) FROM "
        "(SELECT * FROM pair_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"
    ).fetchall()
    by = {}
    for ch, us in rows:
        by.setdefault(ch, []).append(us / 1e6)
    assert set(got) == set(by)
    for ch, vals in by.items():
        assert got[ch]["requests"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _close_rank(vals, got[ch][name], q), (ch, name)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
