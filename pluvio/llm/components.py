"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.staging import Staging


def _label(column: str) -> Column:
    return F.xxhash64(F.col(column).cast("long"))


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """Give every linked node its component: columns ``node``, ``component``.

    ``links`` has two BIGINT columns ``a`` and ``b``.  ``component`` is the
    smallest node that can be reached.  Nodes without links to others do not
    appear; an empty table gives an empty one.

    Each pass lets every node join its neighbour with the smallest label and
    then merges joined nodes, so the graph shrinks by a constant factor a pass
    and ends after a number of passes that grows with the logarithm of its
    longest path.  Labels are one-to-one hashes of the nodes: with the nodes'
    own numbers, a path in ascending order would shrink by one node a pass.
    """
    links = staging.write(links.where("a <> b").select("a", "b").distinct(), "links")
    edges = links.select(_label("a").alias("a"), _label("b").alias("b"))
    passes = []
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min("b").alias("b"))
        joined = joined.select(F.col("a").alias("label"), F.least("a", "b").alias("into"))
        joined = staging.write(joined, "joined")
        passes.append(joined)
        ends = [joined.select(F.col("label").alias(c), F.col("into").alias(f"new_{c}")) for c in "ab"]
        edges = (
            edges.join(ends[0], "a")
            .join(ends[1], "b")
            .where("new_a <> new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct()
        )
        edges = staging.write(edges, "merged")
        if edges.isEmpty():
            break
    while len(passes) > 1:
        later = passes.pop().select(F.col("label").alias("into"), F.col("into").alias("last"))
        earlier = passes.pop().join(later, "into", "left")
        passes.append(earlier.select("label", F.coalesce("last", "into").alias("into")))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = staging.write(
        nodes.withColumn("label", _label("node")).join(passes[0], "label").select("node", "into"),
        "nodes",
    )
    smallest = nodes.groupBy("into").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "into").select("node", "component")
