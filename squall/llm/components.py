"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns a, b) by component: columns node, component.

    In each round every node joins the neighbour that comes first in a random
    order, drawn anew per round, and the joined nodes become one. A fixed share of
    the nodes goes each time whatever the graph's shape, so the number of rounds
    grows with the logarithm of the largest component. The label is the smallest
    node. Nodes without links don't appear.
    """
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    nodes = links.select("a").union(links.select("b")).distinct()
    labels = saved(nodes.select(F.col("a").alias("node"), F.col("a").alias("top")), "labels")
    turn = 0
    while not links.isEmpty():
        turn += 1
        own, other = (F.struct(F.xxhash64(end, F.lit(turn)).alias("rank"), F.col(end).alias("node")) for end in ("a", "b"))
        both = links.union(links.select("b", "a"))
        # A node moves to its first neighbour if that comes before it; chains of moves end in later rounds.
        first = both.groupBy("a").agg(F.min(other).alias("first"))
        moves = saved(first.select(F.col("a").alias("old"), F.least("first", own).getField("node").alias("new")), "moves")
        for end in ("a", "b"):
            links = links.join(moves, links[end] == moves["old"]).drop("old", end).withColumnRenamed("new", end)
        links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "links")
        labels = saved(labels.join(moves, labels["top"] == moves["old"], "left")
                       .select("node", F.coalesce("new", "top").alias("top")), "labels")
    smallest = labels.groupBy("top").agg(F.min("node").alias("component"))
    return labels.join(saved(smallest, "smallest"), "top").select("node", "component")
