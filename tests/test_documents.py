"""JSON document readers give the same tables as the stored Parquet ones."""

import json
import os

from pyspark.sql import functions as F

from oracle import normalized
from versus.operators import allowlist, tags
from versus.plans.common import cleaned
from versus.sources.documents import read_allow_documents, read_tag_cache, read_tag_documents


def test_tag_documents_round_trip(spark, tiny, workdir):
    stored = spark.read.parquet(os.path.join(tiny, "tag_docs.parquet"))
    path = os.path.join(workdir, "tag_docs_json")
    stored.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    again = read_tag_documents(spark, path)
    a = tags.build_catalog(stored).collect()
    b = tags.build_catalog(again).collect()
    assert normalized([tuple(r) for r in a]) == normalized([tuple(r) for r in b])


def test_allow_documents_round_trip(spark, tiny, workdir):
    stored = spark.read.parquet(os.path.join(tiny, "allow_docs.parquet"))
    path = os.path.join(workdir, "allow_json")
    stored.write.json(path)
    a = allowlist.read_allowlist(stored).collect()
    b = allowlist.read_allowlist(read_allow_documents(spark, path)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_tag_cache_file(spark, workdir):
    # A made-up cache with one found tag and one miss.
    cache = {
        "surf": {"exists": True, "name": "surf", "type": "Water", "damage_class": "special", "power": 90, "priority": 0},
        "bogus-tag": {"exists": False},
    }
    path = os.path.join(workdir, "cache.json")
    with open(path, "w") as fh:
        json.dump(cache, fh)
    rows = {r["slug"]: r for r in read_tag_cache(spark, path).collect()}
    assert rows["surf"]["found"] and rows["surf"]["power"] == 90 and rows["surf"]["tag_type"] == "Water"
    assert not rows["bogus-tag"]["found"] and rows["bogus-tag"]["tag_type"] is None


def test_strip_normalisation_deletes_spaces(spark, tiny):
    # Made-up entity whose allow-list holds a hyphenated and a plain slug.
    rows = spark.createDataFrame([(1, "x", "Surf, Swords Dance, Surf")], "entity_id long, name string, tags string")
    docs = spark.createDataFrame([("x", 200, ["surf", "swords-dance"])], "species_key string, doc_status int, allowed array<string>")
    slug = allowlist.filter_allowed(rows, docs).first()["filtered_tags"]
    strip = allowlist.filter_allowed(rows, docs, normalize="strip").first()["filtered_tags"]
    assert slug == "surf, swords-dance, surf"
    assert strip == "surf, surf"
    assert cleaned(spark, tiny).where(F.col("tags").isNull()).count() == 0
