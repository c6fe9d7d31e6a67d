"""Helpers shared by the corpus operators: stored intermediate tables and bounded text batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from versus.session import scratch_path

# Text handled at a time inside a task, so that numpy work on it stays within tens of MB.
SLICE_BYTES = 4_000_000


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new table in the shared scratch folder and read it back.

    Later steps then neither repeat the work nor depend on executors that have gone.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``size`` bytes each.

    A single longer text forms a slice of its own; no text is ever cut.
    """
    for batch in batches:
        lengths = batch.column(column)
        start = total = 0
        for i, n in enumerate(pc.binary_length(lengths).to_pylist()):
            if total and total + (n or 0) > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
