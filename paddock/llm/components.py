"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.sources.storage import checkpoint_frame


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``,
    undirected); the component is its smallest node.

    Each turn points every node at its smallest neighbour, merges nodes that
    point at the same one, and keeps only links between different merged nodes.
    The graph shrinks at least by half a turn, nothing is collected, and each
    turn is checkpointed, so neither plans nor lost executors make earlier turns
    run again.  Self-links and nulls are ignored.
    """
    links = checkpoint_frame(_both_ways(links.select("a", "b")))
    labels = None
    while not links.isEmpty():
        smallest = checkpoint_frame(links.groupBy(F.col("a").alias("node"))
                                    .agg(F.least("node", F.min("b")).alias("to")))
        if labels is None:
            labels = smallest.withColumnRenamed("to", "component")
        else:
            moved = smallest.withColumnRenamed("node", "component")
            labels = (labels.join(moved, "component", "left")
                      .select("node", F.coalesce("to", "component").alias("component")))
        labels = checkpoint_frame(labels)
        a = smallest.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        b = smallest.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        merged = links.where("a < b").join(a, "a").join(b, "b")
        links = checkpoint_frame(_both_ways(merged.select(F.col("to_a").alias("a"),
                                                          F.col("to_b").alias("b"))))
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels


def _both_ways(links: DataFrame) -> DataFrame:
    """Every link once in each direction."""
    ends = F.array(F.struct(F.col("a"), F.col("b")),
                   F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.where("a <> b").select(F.inline(ends)).distinct()
