"""Reports over requests: misspelling groups and the age of allow-list documents."""

from versus.plans import allowlist as A
from versus.plans import requests as R
from versus.plans.common import entities
from versus.sources.tables import read_allow_docs


def test_name_clusters_cover_every_unknown_name_once(spark, tiny):
    suggested = R.suggest_names(spark, tiny).toPandas()
    found = R.unresolved_name_clusters(spark, tiny).toPandas()
    assert found["spellings"].sum() == len(suggested) and not found["suggestion"].duplicated().any()
    assert (found["requests"] >= found["top_requests"]).all()
    top = suggested.sort_values(["requests", "key"], ascending=[False, True]).groupby("suggestion", dropna=False).first()
    assert all(top["key"][r.suggestion] == r.top_spelling for r in found.dropna(subset=["suggestion"]).itertuples())


def test_staleness_uses_the_latest_document_and_request(spark, tiny):
    found = {r["name"]: r for r in A.allowlist_staleness(spark, tiny).collect()}
    assert len(found) == entities(spark, tiny).count()
    latest = {}
    for d in read_allow_docs(spark, tiny).orderBy("fetched_at", "doc_id").collect():
        latest[d["species_key"]] = d
    asked = {}
    for r in R.resolve_requests(spark, tiny).where("a_found or b_found").orderBy("submitted_at").collect():
        asked.update({k: r["submitted_at"] for k in (r["a_key"], r["b_key"])})
    for name, row in found.items():
        document = latest.get(name)
        assert row["fetched_at"] == (document and document["fetched_at"]) and row["last_request"] == asked.get(name)
        if document and name in asked:
            assert abs(row["age_days"] - (asked[name] - document["fetched_at"]).total_seconds() / 86400) < 1e-9
