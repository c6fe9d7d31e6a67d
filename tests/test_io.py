"""Sources and sinks: spreadsheet CSV, header checks, CSV export, stored catalog, reports."""

import csv
import datetime as dt
import os
from pathlib import Path

import pytest
from versus.sources import roster
from versus.operators.clean import clean_roster
from versus.operators.tags import CATALOG_COLUMNS, build_catalog
from versus.plans import allowlist as A
from versus.plans import requests as R
from versus.plans import tags as T
from versus.sources.roster import MissingColumnError, conform_schema, read_entities_csv
from versus.streaming.sinks import attempt_path

HEADER = (
    "Index,Species,Type1,Tyep2,Ability1,Ability2,Ability3,level,base_experience,HP,Attack,Defence,"
    "Sp.Attack,Sp.Defence,Speed,Total,Weight,Height,Seed Type,Egg Type1,Egg Type2,Moves"
)


def _write_latin1(path, lines):
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("\n".join(lines) + "\n")


def test_spreadsheet_csv_round(spark, workdir):
    # A made-up two-row export: accented, tab-padded name; missing words; a quoted cell.
    path = os.path.join(workdir, "roster.csv")
    _write_latin1(path, [
        HEADER,
        '7,\t Flabé \t,Fire,NA,Blaze,,None,50,64,45.0,  52 ,43,60,50,65,315,8.5,0.6,x,Monster,,"Ember, Scratch"',
        '8,EMBER,fire , ,,,,N/A,,?,4 5,1O5,60,50,65,,,,,,,',
    ])
    raw = read_entities_csv(spark, path)
    rows = {r["entity_id"]: r for r in clean_roster(raw).collect()}
    a, b = rows[7], rows[8]
    assert a["name"] == "flabé" and a["cat2"] == "None" and a["trait3"] == "Unknown" and a["trait2"] == "Unknown"
    assert (a["hp"], a["attack"], a["tags"]) == (45, 52, "Ember, Scratch")
    assert (b["name"], b["cat1"], b["cat2"], b["level"]) == ("ember", "fire ", " ", 0)
    assert (b["hp"], b["attack"], b["defence"], b["tags"]) == (0, 0, 0, "Unknown")


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "x")], "Index long, Species string")
    with pytest.raises(MissingColumnError, match="type1"):
        conform_schema(df)


def test_filtered_tags_are_a_subsequence(spark, sf):
    for r in A.filter_allowed_tags(spark, sf).collect():
        tokens = [t.strip().lower().replace(" ", "-") for t in r["tags"].split(",")]
        kept = r["filtered_tags"].split(", ") if r["filtered_tags"] else []
        it = iter(tokens)
        assert all(any(k == t for t in it) for k in kept)


def test_stored_catalog_keeps_first_entries(spark, tiny, workdir):
    path = os.path.join(workdir, "catalog")
    first = T.build_tag_catalog(spark, tiny, output=path)
    n = first.count()
    again = T.build_tag_catalog(spark, tiny, output=path)
    assert again.count() == n
    # A later lookup that changes a stored slug's power, and a new slug (made up for the test).
    slug = first.where("found").first()["slug"]
    later = dt.datetime(2027, 1, 1)
    extra = spark.createDataFrame(
        [(1, slug, later, 200, slug, ("X",), ("physical",), 999, 0), (2, "brand-new", later, 404, "brand new", None, None, None, None)],
        "doc_id long, slug string, fetched_at timestamp, http_status int, name string, "
        "type struct<name:string>, damage_class struct<name:string>, power int, priority int",
    )
    stored = T.store_catalog(spark, build_catalog(extra), path)
    assert stored.count() == n + 1
    assert stored.where(f"slug = '{slug}'").first()["power"] != 999


def test_a_failed_catalog_write_does_not_stop_the_next(spark, tiny, workdir):
    path = os.path.join(workdir, "catalog")
    unfinished = os.path.join(path, "batch=0", "attempt=a0")
    os.makedirs(unfinished)
    with open(os.path.join(unfinished, "part-0.parquet"), "w") as fh:
        fh.write("broken off")
    built = T.catalog(spark, tiny)
    assert T.store_catalog(spark, built, path).count() == built.count()
    # A second run that started before the first had finished stores the same slugs again.
    built.select(*CATALOG_COLUMNS).write.parquet(attempt_path(path, 0))
    assert T.store_catalog(spark, built, path).count() == built.count() == T.read_catalog(spark, path).select("slug").distinct().count()


def test_role_table_and_report_written(spark, tiny, workdir):
    out = os.path.join(workdir, "roles")
    T.assign_roles(spark, tiny, output=out, catalog_path=os.path.join(workdir, "catalog"))
    roles = spark.read.parquet(os.path.join(out, "roles"))
    assert "role" in roles.columns and "trait1" in roles.columns
    assert spark.read.parquet(os.path.join(out, "tag_report")).count() == T.tag_report(spark, tiny).count()


def test_label_drift_counts_utc_days(spark, tiny):
    want = sorted(map(tuple, R.request_label_drift(spark, tiny).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, R.request_label_drift(spark, tiny).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
