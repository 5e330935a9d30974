"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.sources.storage import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach, from the first two columns of ``edges``.

    Returns node and component for every node of the graph. Each round hangs the
    larger neighbours of a node, and then the smaller ones, on the smallest node
    nearby, until every component is a star. The number of rounds grows with the
    logarithm of the longest chain, and no step gathers a node's neighbours.

    Neighbourhood minima are checkpointed before they meet the edges again: the
    join then reads two plain shuffles, which adaptive execution splits where one
    node has very many edges.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    given = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u IS NOT NULL").distinct().checkpoint()
    links = given.where("u != v")
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")).checkpoint()
        hung = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = hung.where("u != v").distinct().checkpoint()
        nearest = links.groupBy("u").agg(F.min("v").alias("low")).checkpoint()
        rest = links.join(nearest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = nearest.select("u", F.col("low").alias("v")).unionByName(rest).distinct().checkpoint()
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes.join(links, nodes["node"] == links["u"], "left").select("node", F.coalesce("v", "node").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the links, equal only when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
