"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node of ``links``.

    ``links`` has integer columns ``a`` and ``b``. Alternating stars: every node first
    hands its larger neighbours to its smallest one, then its smaller neighbours, until
    each component is one star. The number of passes grows with the logarithm of the
    longest path, and no node's neighbours are ever gathered in one place. Links with a
    null or with the same node twice are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downward(links).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _downward(both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = _downward(small).checkpoint()


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
            .filter("real").select("a", "b").distinct())
