"""Connected components of a graph given by its links, spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored


def _towards_least(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """One sweep: link each node's neighbours to the least node around it.

    ``edges`` run from ``node`` to ``other``. Least nodes are found by aggregation
    and joined back, so a node with very many links is never held in one task.
    """
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    near = edges.join(least, "node")
    moved = near.where(F.col("other") < F.col("node") if keep_smaller else F.col("other") > F.col("node"))
    moved = moved.select(F.col("other").alias("node"), F.col("least").alias("other"))
    if keep_smaller:
        moved = moved.unionByName(least.select("node", F.col("least").alias("other")))
    return moved.where(F.col("node") != F.col("other")).distinct()


def _settled(edges: DataFrame) -> bool:
    """True if every node has one link, to a node that has none of its own."""
    ends = (edges.select("node", F.lit(1).alias("down"), F.lit(0).alias("up"))
            .unionByName(edges.select(F.col("other").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))))
    each = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return each.where(F.col("down") + F.col("up") > 1).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two integer columns, in any direction, repeated or not. Nodes
    without a link to another node are left out. Sweeps over larger and smaller
    neighbours take turns until every node points at the least of its component.
    """
    a, b = links.columns[:2]
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _towards_least(both, keep_smaller=False)
        downward = larger.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        edges = stored(_towards_least(downward, keep_smaller=True), "links")
    return edges.select("node", F.col("other").alias("component"))
