"""Every corpus job over a folder of tables: its rows, and which documents count as held out."""

from zlib import crc32

import pytest

from versus.llm import queries

ONE_ROW_A_DOCUMENT = [
    queries.document_languages, queries.document_secrets, queries.document_copies, queries.document_scores,
    queries.documents_without_repeated_passages, queries.document_token_counts, queries.document_token_store, queries.benchmark_like_documents,
]


@pytest.fixture(scope="module")
def doc_ids(spark, tiny):
    return sorted(r["doc_id"] for r in queries.table(spark, tiny, "documents").select("doc_id").collect())


@pytest.mark.parametrize("job", ONE_ROW_A_DOCUMENT, ids=lambda job: job.__name__)
def test_each_document_has_one_row(spark, tiny, doc_ids, job):
    rows = job(spark, tiny).collect()
    assert sorted(r["doc_id"] for r in rows) == doc_ids
    held_out = {queries.document_languages: (3, 1), queries.document_scores: (7, 2)}
    if job in held_out:
        modulus, rest = held_out[job]
        assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % modulus == rest) for r in rows)


@pytest.mark.parametrize("job", [queries.packed_documents, queries.tightly_packed_documents], ids=lambda job: job.__name__)
def test_every_document_is_packed(spark, tiny, doc_ids, job):
    assert sorted({r["doc_id"] for r in job(spark, tiny).collect()}) == doc_ids


def test_vectors_and_benchmark_items(spark, tiny, doc_ids):
    vectors = queries.table(spark, tiny, "embeddings").count()
    assert queries.vector_copies(spark, tiny).count() == vectors
    assert {r["doc_id"] for r in queries.contaminated_documents(spark, tiny).collect()} <= set(doc_ids)
