"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtape.llm.common import cut_lineage


def flatten(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) pointers to their ends; each step doubles the distance covered."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        parents = cut_lineage(parents.join(above, "parent", "left")
                              .select("node", F.coalesce("top", "parent").alias("parent"), (F.col("top") != F.col("parent")).alias("moved")))
        if parents.where("moved").isEmpty():
            return parents.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to its component, named by one of its nodes.

    ``links`` has two columns of node ids, ``a`` and ``b``; null ends count as no
    link. Returns node and component. Each round points every node at its
    smallest neighbour, merges what is then connected and keeps the links
    between the merged groups, which at least halves the nodes that have any.
    """
    found = None
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    while True:
        both = links.union(links.select("b", "a"))
        parents = flatten(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")))
        merged = parents.select(F.col("node").alias("component"), "parent")
        found = parents.withColumnRenamed("parent", "component") if found is None else (
            found.join(merged, "component", "left").select("node", F.coalesce("parent", "component").alias("component")))
        found = cut_lineage(found)
        links = cut_lineage(
            links.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("x")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("y")), "b")
            .where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        if links.isEmpty():
            return found
