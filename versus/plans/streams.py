"""Run the streaming jobs over the stored tables until all rows are read, and return their results.

Each run uses fresh output and checkpoint folders below the scratch root. To
keep a long-running job instead, call :mod:`versus.streaming.jobs` directly
with permanent paths and ``once=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versus.session import scratch_path
from versus.sources.tables import table_path
from versus.streaming import jobs, sinks


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_request_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels of every distinct resolved request, as the labelling stream leaves them."""
    root = scratch_path(spark, "stream-labels")
    _finish(jobs.label_requests(spark, base, table_path(base, "pair_requests"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").select(*jobs.LABEL_COLUMNS)


def stream_hourly_requests(spark: SparkSession, base: str) -> DataFrame:
    """Distinct and late requests per (hour of submission, channel) from the request stream."""
    root = scratch_path(spark, "stream-hourly")
    _finish(jobs.hourly_requests(spark, table_path(base, "pair_requests"), f"{root}/out", f"{root}/checkpoint"))
    return sinks.read_upserted(
        spark, f"{root}/out", ["window_start", "channel"],
        "window_start timestamp, channel string, requests long, late long",
    ).select("window_start", "channel", "requests", "late")


def stream_entity_request_counts(spark: SparkSession, base: str) -> DataFrame:
    """Request count and first/last request time per first-side entity, from the request stream."""
    root = scratch_path(spark, "stream-entity")
    _finish(jobs.entity_request_counts(spark, base, table_path(base, "pair_requests"), f"{root}/out", f"{root}/checkpoint"))
    return sinks.read_upserted(
        spark, f"{root}/out", ["a_id"], "a_id long, requests long, first_at timestamp, last_at timestamp"
    ).select("a_id", "requests", "first_at", "last_at")


def stream_tag_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The stored catalog after merging the tag lookup stream, first verdict per slug winning."""
    root = scratch_path(spark, "stream-catalog")
    _finish(jobs.tag_catalog(spark, table_path(base, "tag_docs"), f"{root}/out", f"{root}/checkpoint"))
    return jobs.read_catalog(spark, f"{root}/out")
