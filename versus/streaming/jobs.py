"""Structured Streaming jobs over arriving pair requests and tag lookups.

Each job reads its source folder as a file stream (files in arrival order),
keeps its progress in a checkpoint folder and writes to an output folder, so a
stopped job resumes where it left off when started again with the same paths.
Entities and the affinity chart are static tables joined to each micro-batch.

* Redelivered requests are dropped with streaming ``dropDuplicates`` on
  ``request_id``: its state store remembers every id seen, however late a copy
  arrives; sessions from :func:`versus.session.build_session` keep that state in RocksDB.
* Labelled requests go to the file sink, which records each committed batch in
  its own log and so writes every request exactly once.
* Counts are streaming aggregations in update mode; their changed rows are
  upserted into a keyed table (see :mod:`versus.streaming.sinks`).
* The catalog merge keeps the first verdict per slug: each batch adds only slugs
  not stored by an earlier batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versus.functions.text import normalize_key
from versus.operators import tags
from versus.operators.scoring import with_rule_features
from versus.operators.pairs import side
from versus.plans.common import entities, maps
from versus.streaming import sinks

REQUEST_SCHEMA = (
    "request_id long, a_name string, b_name string, channel string, submitted_at timestamp, ingested_at timestamp"
)
TAG_DOC_SCHEMA = (
    "doc_id long, slug string, fetched_at timestamp, http_status int, name string, "
    "type struct<name:string>, damage_class struct<name:string>, power int, priority int"
)
LABEL_COLUMNS = ("request_id", "a_id", "b_id", "submitted_at", "advantage", "differential", "label")


def stream_source(path: str) -> tuple[str, str | None]:
    """(folder, file name filter) to stream a table stored as one file or as a folder of files."""
    if os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def _stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    folder, only = stream_source(source)
    reader = spark.readStream.schema(schema)
    if only:
        reader = reader.option("pathGlobFilter", only)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer


def label_requests(spark: SparkSession, base: str, source: str, output: str, checkpoint: str,
                   files_per_batch: int | None = None, once: bool = True):
    """Start the labelling stream: each distinct resolved request labelled once, appended to ``output``."""
    stream = _stream(spark, source, REQUEST_SCHEMA, files_per_batch).dropDuplicates(["request_id"])
    keyed = stream.select("request_id", normalize_key("a_name").alias("a_key"), normalize_key("b_name").alias("b_key"), "submitted_at")
    ents = entities(spark, base)
    a = side(ents, "a_").withColumnRenamed("a_name", "_ak")
    b = side(ents, "b_").withColumnRenamed("b_name", "_bk")
    joined = keyed.join(a, F.col("a_key") == F.col("_ak")).join(b, F.col("b_key") == F.col("_bk"))
    labelled = with_rule_features(joined, maps(spark, base)).select(*LABEL_COLUMNS)
    query = _run(labelled.writeStream.format("parquet").outputMode("append"), checkpoint, once).start(output)
    return query


def hourly_requests(spark: SparkSession, source: str, output: str, checkpoint: str,
                    files_per_batch: int | None = None, once: bool = True, allowed_lateness: str | None = None):
    """Start the hourly-count stream: distinct requests and late ones per (hour, channel), upserted.

    Without ``allowed_lateness`` no row is ever dropped for lateness (state keeps
    every window and request id); with it, state older than that is released.
    """
    stream = _stream(spark, source, REQUEST_SCHEMA, files_per_batch)
    if allowed_lateness:
        stream = stream.withWatermark("submitted_at", allowed_lateness)
    unique = stream.dropDuplicates(["request_id", "submitted_at"])
    late = F.col("ingested_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
    counts = unique.groupBy(F.window("submitted_at", "1 hour").alias("w"), "channel").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late")
    )
    rows = counts.select(F.col("w.start").alias("window_start"), "channel", "requests", "late")
    writer = rows.writeStream.outputMode("update").foreachBatch(sinks.batch_writer(output))
    return _run(writer, checkpoint, once).start()


def entity_request_counts(spark: SparkSession, base: str, source: str, output: str, checkpoint: str,
                          files_per_batch: int | None = None, once: bool = True):
    """Start the per-entity stream: request count and first/last request time per a_id, upserted."""
    stream = _stream(spark, source, REQUEST_SCHEMA, files_per_batch).dropDuplicates(["request_id"])
    keys = entities(spark, base).select(F.col("name").alias("_ak"), F.col("entity_id").alias("a_id"))
    # Counted by name first: a name that makes up much of the log is then one row when it meets the entities.
    counts = stream.groupBy(normalize_key("a_name").alias("a_key")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at")
    )
    counts = counts.join(keys, F.col("a_key") == F.col("_ak")).select("a_id", "requests", "first_at", "last_at")
    writer = counts.writeStream.outputMode("update").foreachBatch(sinks.batch_writer(output))
    return _run(writer, checkpoint, once).start()


def catalog_merger(output: str):
    """``foreachBatch`` function: add each batch's first verdicts for slugs no earlier batch stored."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = tags.build_catalog(batch)
        stored = sinks.read_log(spark, output, before=batch_id)
        if stored is not None:
            fresh = fresh.join(stored.select("slug"), "slug", "left_anti")
        fresh.select(*tags.CATALOG_COLUMNS).write.parquet(sinks.attempt_path(output, batch_id))

    return merge


def tag_catalog(spark: SparkSession, source: str, output: str, checkpoint: str,
                files_per_batch: int | None = None, once: bool = True):
    """Start the catalog stream: lookups merged into the stored catalog, existing entries winning."""
    stream = _stream(spark, source, TAG_DOC_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(catalog_merger(output))
    return _run(writer, checkpoint, once).start()


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    log = sinks.read_log(spark, output)
    if log is None:
        return spark.createDataFrame([], "slug string, found boolean, tag_type string, tag_class string, "
                                         "power int, priority int, fetched_at timestamp")
    return log.select(*tags.CATALOG_COLUMNS)
