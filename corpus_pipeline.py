"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, as stored Parquet. All but the last
return the columns of ``documents``. ``run`` applies them in order:

    from corpus_pipeline import run
    packed = run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versus.llm import contamination, language, line_dedup, packing, simhash
from versus.llm.queries import table, tokenizer
from versus.llm.tables import free_name, materialize

# Share of a text that its main language must reach.
MAIN_LANGUAGE = 0.5


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in the first column of ``ids``."""
    gone = free_name(docs, "_gone")
    return docs.join(ids.toDF(gone), F.col("doc_id") == F.col(gone), "left_anti")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those in which no language makes up half."""
    model = language.learn_languages(docs)
    judged = language.identify_languages(docs, model)
    rejected = judged.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MAIN_LANGUAGE))
    return _without(docs.where("text is not null"), rejected.select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and set ``n_chars`` to the new length."""
    count = free_name(docs, "_removed")
    cut = line_dedup.drop_repeated_passages(docs, count=count)
    changed = {"n_chars": F.when(F.col(count) > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))}
    return cut.withColumns(changed if "n_chars" in docs.columns else {}).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id."""
    groups = simhash.simhash_groups(docs, shingle=3, max_bits=3)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contamination.find_benchmark_items(docs, table(spark, sf_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json", None), 0, 2048)


STAGES = [
    ("language ID", keep_identified),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's rows are stored and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
