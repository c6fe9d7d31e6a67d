"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every job is called as ``job(spark, folder)``. Jobs that need a tokenizer take the
folder with its files from ``tokenizers``, or from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versus.llm import (
    contamination,
    cutting_stock,
    grid_join,
    language,
    line_dedup,
    packing,
    resampling,
    secrets,
    simhash,
    suffix_tree,
    token_counts,
    token_store,
)
from versus.llm.tokens import read_definition
from versus.session import scratch_path

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table. Also lets Python workers on this machine import the package from where it lies."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in (PACKAGE_ROOT, *paths) if p)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str, tokenizers: str | None) -> str:
    return read_definition(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def _share(modulus: int) -> F.Column:
    """A number from 0 to ``modulus`` - 1 that splits documents by their id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(modulus))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.where(_share(3) != 1))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(_share(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages", "shares")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(table(spark, folder, "documents"), shingle=3, max_bits=3)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document, learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    scored = suffix_tree.score_texts(docs, docs.where(_share(7) != 2))
    return scored.select("doc_id", F.coalesce(_share(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return grid_join.near_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.drop_repeated_passages(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return contamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    definition = tokenizer("byte_bpe_50k.json", tokenizers)
    return token_counts.count_tokens(table(spark, folder, "documents"), definition, limit=1024)


def document_token_store(spark: SparkSession, folder: str, tokenizers: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token ids of every document to a new store at ``path`` and list what it holds."""
    path = path or scratch_path(spark, "token-store")
    token_store.write_token_store(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json", tokenizers), 2, path)
    return token_store.read_token_store(spark, path)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json", tokenizers), 0, 2048)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and a quarter of them drawn by it."""
    return resampling.sample_like(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tightly_packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in sequences of 4,096 tokens without padding."""
    return cutting_stock.pack_tightly(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json", tokenizers))
