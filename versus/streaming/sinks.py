"""Idempotent keyed sinks for ``foreachBatch``.

A keyed table is kept as a log of micro-batches: each attempt at batch ``i``
writes its changed rows to a new folder ``<path>/batch=i/attempt=<id>``, and
readers take exactly one committed attempt per batch. A batch replayed after a
failure (same input files, so the same rows) therefore never counts twice, and
nothing already written is replaced or removed. The current table is the
latest row per key over all batches, read back with one ``max_by`` aggregate;
:func:`compact` writes it as a single snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
ATTEMPT = "attempt"


def attempt_path(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``."""
    # The "a" prefix keeps partition discovery from reading an all-digit id as a number.
    return f"{path.rstrip('/')}/{BATCH}={batch_id}/{ATTEMPT}=a{uuid.uuid4().hex}"


def batch_writer(path: str):
    """A ``foreachBatch`` function that stores each micro-batch attempt in its own new folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(attempt_path(path, batch_id))

    return write


def finished_attempts(spark: SparkSession, path: str) -> list[str]:
    """Folders of the attempts below ``path`` that were committed: those with Spark's success marker."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{BATCH}=*/{ATTEMPT}=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return [status.getPath().getParent().toString() for status in found or []]


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """One finished attempt per stored micro-batch (optionally only batches before
    ``before``), without the attempt column; None if nothing is stored."""
    chosen: dict[int, str] = {}
    for attempt in sorted(finished_attempts(spark, path)):
        batch = int(attempt.rsplit(f"/{BATCH}=", 1)[1].split("/")[0])
        if before is None or batch < before:
            chosen.setdefault(batch, attempt)
    if not chosen:
        return None
    return spark.read.option("basePath", path).parquet(*chosen.values()).drop(ATTEMPT)


def read_upserted(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The keyed table: for each key the row written by the latest batch."""
    log = read_log(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: list[str], schema: str, target: str) -> str:
    """Write the current keyed table as one snapshot at the new path ``target``."""
    read_upserted(spark, path, keys, schema).write.parquet(target)
    return target
