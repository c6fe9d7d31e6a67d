"""Removal of passages that repeat across documents, by overlapping windows of lines.

Every run of three consecutive non-blank lines is hashed. Of each window that
occurs more than once, the first occurrence stays; the later ones mark their
lines, overlapping marks merge, and marked lines go. A long text on fewer lines is one window.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_128_digest

from versus.llm.tables import free_name, materialize, slices


def _windows(docs: DataFrame, width: int, long_text: int) -> DataFrame:
    """``window`` (128-bit hash), ``doc_id``, and the first and last line of each window of each text."""

    def run(batches):
        for batch in slices(batches):
            out: tuple[list, list, list, list] = ([], [], [], [])
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                filled = [(i, line.strip()) for i, line in enumerate(text.split("\n")) if line.strip()]
                whole = 0 < len(filled) < width and len(text.split()) > long_text
                for part in [filled] if whole else [filled[i : i + width] for i in range(len(filled) - width + 1)]:
                    out[0].append(xxh3_128_digest("\n".join(line for _, line in part)))
                    out[1].append(doc_id)
                    out[2].append(part[0][0])
                    out[3].append(part[-1][0])
            types = (pa.binary(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=["window", "doc_id", "top", "bottom"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return rows.mapInArrow(run, "window binary, doc_id long, top int, bottom int")


def repeated_lines(docs: DataFrame, width: int = 3, long_text: int = 50) -> DataFrame:
    """Per text with repeated passages: ``doc_id`` and ``ranges``, the windows to remove as first and last line.

    The occurrence with the smallest ``doc_id``, then the smallest line, stays.
    """
    windows = materialize(_windows(docs, width, long_text), "line-windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "top")).alias("kept"), F.count(F.lit(1)).alias("n"))
    repeated = first.where("n > 1").select("window", "kept")
    later = windows.join(repeated, "window").where(F.struct("doc_id", "top") > F.col("kept"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("top", "bottom")).alias("ranges"))


def drop_repeated_passages(docs: DataFrame, width: int = 3, count: str = "removed_lines", long_text: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the column ``count``: how many lines went.

    A passage is ``width`` or more consecutive non-blank lines, compared without
    white space at their ends; blank lines inside it go with it. A text with fewer
    lines is a passage as a whole if it has more than ``long_text`` words; shorter ones
    stay as they are, as do rows with a null text or id. Rows that repeat an
    id count as one document. Every row stays, even if no line is left. An input
    column named like ``count`` is replaced.
    """
    ranges, owner = free_name(docs, "_ranges"), free_name(docs, "_owner")
    marks = repeated_lines(docs, width, long_text).select(F.col("doc_id").alias(owner), F.col("ranges").alias(ranges))

    def lines_of(spans) -> set[int]:
        return {i for s in spans for i in range(s["top"], s["bottom"] + 1)}

    @F.pandas_udf(StringType())
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(t, s):
            gone = lines_of(s)
            return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)

        return pd.Series([None if t is None else one(t, s) for t, s in zip(text, spans)], dtype=object)

    joined = docs.join(marks, docs["doc_id"] == F.col(owner), "left")
    marked = F.col(ranges).isNotNull()
    covered = F.size(F.array_distinct(F.flatten(F.transform(ranges, lambda s: F.sequence(s["top"], s["bottom"])))))
    text = F.when(marked, cut(F.when(marked, F.col("text")), ranges)).otherwise(F.col("text"))
    kept = [text.alias(c) if c.lower() == "text" else F.col(c) for c in docs.columns if c.lower() != count.lower()]
    return joined.select(*kept, F.when(marked, covered).otherwise(0).cast("int").alias(count))
