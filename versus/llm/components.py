"""Connected components of a link table, by alternating star contractions.

Every round replaces links by links to smaller neighbours: first each node's
larger neighbours are tied to its smallest one, then each node and its smaller
neighbours. The rounds end when nothing changes, and every node then links
straight to the smallest node of its component. Each round is a few joins and
partial aggregates; links are never gathered per node or on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versus.llm.tables import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (``node``, ``root``) per linked node; ``root`` is the component's smallest node.

    ``links`` holds long node ids in ``a`` and ``b``, in any direction; repeated
    links and links of a node to itself do no harm, rows with a null are ignored.
    """
    high, low = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars = materialize(links.select(high, low).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
        stars = materialize(_small_star(_large_star(stars)), "links")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    tied = both.join(least, "u").where("v > u")
    return tied.select(F.col("v").alias("a"), F.least("u", "m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    tied = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.union(least.select("a", "m")).distinct()


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` nodes, by links between ``a[i]`` and ``b[i]``.

    For the links found inside one task: each node then needs one link, to its root.
    """
    root = np.arange(n)
    while a.size:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
    return root
