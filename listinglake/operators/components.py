"""Connected components of a large graph, in rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every edge with the smallest of its first node and that node's neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` has two node ids, ``a`` and ``b``; the result has ``node`` and
    ``root``, the smallest id of its component. Alternating star contraction
    halves long chains in each round. Only smallest neighbours are
    aggregated, so a node with very many links never meets them in one task,
    and every round is stored in the shared checkpoint folder.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        hung = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        low = _to_smallest(hung.distinct())
        edges = materialize(low.select("b", "m").union(low.select("a", "m")).toDF("a", "b").where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
