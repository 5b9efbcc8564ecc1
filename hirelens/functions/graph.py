"""Connected components of an undirected graph, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.tables import pin


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or to the node itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (
        both.join(low, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        .distinct()
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Where a node has several smaller neighbours, link those with the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    others = edges.join(low, "u").where(F.col("v") > F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return low.select("u", F.col("low").alias("v")).unionByName(others).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest member) for every node of ``edges``.

    ``edges`` has the columns ``u`` and ``v`` of one orderable type.  Loops and
    nulls are ignored, so a node without an edge to another one is absent.
    Each pass shortens all paths at once until every node hangs on the smallest
    of its component, so passes grow with the logarithm of the longest path.
    Passes are pinned with ``checkpoint()``; no link reaches the driver.
    """
    now = pin(
        edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    seen = None
    while True:
        total = now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if total[0] == 0 or tuple(total) == seen:
            break
        seen = tuple(total)
        now = pin(_merge_parents(_to_smallest(now)))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
