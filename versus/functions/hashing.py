"""Seeded, portable hashing for reproducible sampling.

``seeded_hash(seed, *parts)`` is the first 15 hex digits of the MD5 of the
``:``-joined arguments, read as a non-negative long. It depends only on the
values, never on partitioning or task order, so a sampler built on it returns
the same rows however its input is split, and any SQL engine with MD5 can
recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int | str, *parts: Column | str | int) -> Column:
    cols = [F.lit(str(seed))]
    for p in parts:
        if isinstance(p, Column):
            cols.append(p.cast("string"))
        elif isinstance(p, int):
            cols.append(F.lit(str(p)))
        else:
            cols.append(F.lit(p))
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
