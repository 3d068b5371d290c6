"""Connected components of an edge table, for tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` holds undirected links between ``a`` and ``b`` (any orderable type). The
    result has one row (node, component) per node that is linked to another one and
    is larger than its label; nodes without a row are their own component. Null ends,
    loops and repeated links are ignored.

    Each round re-links every node's larger neighbours, then its smaller ones, to the
    smallest node among them. Paths shrink by a constant factor per round, so long chains
    settle in a few rounds, and no node ever has to hold all its neighbours in memory.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    mark = _fingerprint(links)
    while True:
        links = _link_smaller(_link_larger(links)).distinct().checkpoint()
        before, mark = mark, _fingerprint(links)
        if mark == before:
            return links.withColumnRenamed("low", "component")


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (both.where("low > node").join(least, "node")
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low")))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    return (links.join(least, "node").where("low > least")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .unionByName(least.withColumnRenamed("least", "low")))


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
