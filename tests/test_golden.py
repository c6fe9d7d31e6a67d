"""Seven hand-made entities with hand-worked expected roles, pair values and ranking.

All entities, tags and requests here are made up for the test.
"""

import datetime as dt
import os

import pytest
from versus.plans import requests as R
from versus.plans import tags as T
from versus.sources.affinity import affinity_table, chart_mapping
from versus.sources.roster import RAW_COLUMNS

ENTITIES = [
    # id, species, type1, type2, level, hp, attack, defence, sp_attack, sp_defence, speed, moves
    (1, "Ember", "Fire", None, "50", "60", "80", "50", "90", "60", "100", "Swords Dance, Tackle"),
    (2, "Fern", "Grass", "Bug", "50", "70", "60", "70", "60", "70", "40", "Toxic Spikes, Tackle"),
    (3, "Brook", "Water", None, "50", "80", "50", "80", "100", "80", "60", "Nasty Plot, Surf"),
    (4, "Shade", "Ghost", None, None, "50", "40", "40", "70", "90", "100", None),
    (5, "Plain", "Normal", None, "50", "100", "100", "60", "30", "50", "60", "U-turn, Bogus Tag"),
    (6, "Crag", "Rock", "Normal", "50", "90", "90", "120", "40", "60", "20", "flip-turn,surf"),
    (7, "Mote", "Electric", "Flying", "50", "40", "30", "30", "110", "50", "120", "Surf"),
]
ROLES = {
    "ember": "Physical Setup Sweeper", "fern": "Hazard Setter", "brook": "Special Setup Sweeper",
    "shade": "Balanced", "plain": "Physical Attacker", "crag": "Pivot", "mote": "Special Attacker",
}
CATALOG = [
    ("tackle", "Normal", "physical", 40), ("surf", "Water", "special", 90), ("u-turn", "Bug", "physical", 70),
    ("swords-dance", "Normal", "status", None), ("nasty-plot", "Normal", "status", None),
    ("toxic-spikes", "Normal", "status", None), ("flip-turn", "Normal", "status", None),
]
# (a, b, product, advantage, six-term differential, vote label)
PAIRS = [
    ("ember", "fern", 4.0, 2.0, 9.0, 1), ("fern", "ember", 0.25, -2.0, -9.0, 0),
    ("ember", "brook", 0.5, -1.0, -5.0, 0), ("ember", "shade", 1.0, 0.0, 20.0, 1),
    ("shade", "ember", 1.0, 0.0, -20.0, 0), ("brook", "plain", 1.0, 0.0, 0.0, 0),
    ("plain", "shade", 0.0, -4.0, 25.0, 0), ("plain", "crag", 0.5, -1.0, -11.0, 0),
    ("crag", "mote", 2.0, 1.0, 44.0, 1), ("mote", "fern", 2.0, 1.0, -19.0, 1),
]
RANKING = [
    ("brook", 0.363802, 0.833333, 0.692474), ("crag", 0.166908, 0.666667, 0.516739),
    ("ember", 0.122405, 0.666667, 0.503388), ("plain", -0.022464, 0.333333, 0.226594),
    ("shade", -0.056046, 0.333333, 0.216519), ("fern", -0.167954, 0.333333, 0.182947),
    ("mote", -0.406651, 0.333333, 0.111338),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    rows = []
    for (i, species, t1, t2, level, hp, at, de, sa, sd, sp, moves) in ENTITIES:
        cells = dict.fromkeys(RAW_COLUMNS)
        cells.update(entity_index=i, species=species, type1=t1, type2=t2, level=level, hp=hp, attack=at,
                     defence=de, sp_attack=sa, sp_defence=sd, speed=sp, moves=moves)
        rows.append(tuple(cells[c] for c in RAW_COLUMNS))
    schema = ", ".join(f"{c} {'long' if c == 'entity_index' else 'string'}" for c in RAW_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, "roster.parquet"))
    affinity_table(spark).write.parquet(os.path.join(base, "affinity.parquet"))
    when = dt.datetime(2026, 1, 20)
    docs = [(100 + k, slug, when, 200, slug, (typ,), (cls,), power, 0) for k, (slug, typ, cls, power) in enumerate(CATALOG)]
    spark.createDataFrame(
        docs, "doc_id long, slug string, fetched_at timestamp, http_status int, name string, "
        "type struct<name:string>, damage_class struct<name:string>, power int, priority int",
    ).write.parquet(os.path.join(base, "tag_docs.parquet"))
    start = dt.datetime(2026, 3, 1)
    reqs = [(k, a.title(), b, "api", start, start + dt.timedelta(seconds=30)) for k, (a, b, *_) in enumerate(PAIRS)]
    # Two requests with names no entity has: a dropped letter and a made-up word.
    reqs += [(100, "embr", "Fern", "api", start, start), (101, "zzzz", "Fern", "batch", start, start)]
    spark.createDataFrame(
        reqs, "request_id long, a_name string, b_name string, channel string, submitted_at timestamp, ingested_at timestamp"
    ).write.parquet(os.path.join(base, "pair_requests.parquet"))
    return base


def test_chart_has_the_documented_cells():
    cells = [f for row in chart_mapping().values() for f in row.values()]
    assert (len(cells), cells.count(2.0), cells.count(0.5), cells.count(0.0)) == (120, 50, 62, 8)


def test_roles(spark, golden):
    got = {r["name"]: r["role"] for r in T.assign_roles(spark, golden).collect()}
    assert got == ROLES


def test_report_and_vocabulary(spark, golden):
    assert T.tag_vocabulary(spark, golden).count() == 10
    report = {r["tag"]: r["found"] for r in T.tag_report(spark, golden).collect()}
    assert sorted(k for k, v in report.items() if not v) == ["Bogus Tag", "Unknown"]
    assert sum(report.values()) == 7


def test_pair_values(spark, golden):
    ids = {r["request_id"]: r for r in R.pair_affinity(spark, golden).collect()}
    adv = {r["request_id"]: r for r in R.net_advantage(spark, golden).collect()}
    feats = {r["request_id"]: r for r in R.pair_features(spark, golden).collect()}
    labels = {r["request_id"]: r for r in R.rule_labels(spark, golden).collect()}
    for k, (_, _, product, advantage, diff, label) in enumerate(PAIRS):
        assert ids[k]["product"] == product
        assert adv[k]["advantage"] == advantage
        assert feats[k]["differential"] == pytest.approx(diff, abs=1e-9)
        assert labels[k]["label"] == label
