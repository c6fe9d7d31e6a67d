"""Generic operators on small tables made up for the test."""

from versus.operators.clean import fill_defaults, normalize_keys
from versus.operators.pairs import sample_rows
from versus.operators.ranking import top_k


def test_fill_defaults_skips_absent_columns(spark):
    df = spark.createDataFrame([(None, None, 3), ("x", 5, None)], "cat2 string, hp int, other int")
    rows = fill_defaults(df).collect()
    assert [tuple(r) for r in rows] == [("None", 0, 3), ("x", 5, None)]


def test_normalize_keys_drops_null_keys(spark):
    df = spark.createDataFrame([(" Ab\t",), (None,), ("cD",)], "name string")
    assert sorted(r["name"] for r in normalize_keys(df, "name").collect()) == ["ab", "cd"]


def test_top_k_and_sample_rows(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(50)], "entity_id long, score double")
    top = top_k(df, "score", 5).collect()
    assert [r["entity_id"] for r in top] == [3, 7, 11, 15, 19] and [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    a = sample_rows(df, "entity_id", 3, seed=1).collect()
    b = sample_rows(df.repartition(7), "entity_id", 3, seed=1).collect()
    assert a == b and len({r["entity_id"] for r in a}) == 3


def test_samplers_ignore_partitioning(spark, sf):
    from versus.operators import pairs
    from versus.plans.common import entities

    ents = entities(spark, sf).select("entity_id", "name", "cat1")
    spread = ents.repartition(13, "name")
    for draw in (
        lambda e: pairs.sample_pairs(e, draws=500, seed=7),
        lambda e: pairs.sample_opponents(e, k=5, seed=7),
        lambda e: pairs.pair_off(e.select("entity_id", "name"), 7).select("match_no", "a_id", "b_id"),
        lambda e: pairs.all_pairs(e, block_by="cat1"),
    ):
        a = sorted(map(tuple, draw(ents).collect()))
        b = sorted(map(tuple, draw(spread).collect()))
        assert a == b
    opp = pairs.sample_opponents(ents, k=5, seed=7).collect()
    n = ents.count()
    assert len(opp) == 5 * n
    assert len({(r["a_id"], r["b_id"]) for r in opp}) == len(opp)
    assert all(r["a_id"] != r["b_id"] for r in opp)
