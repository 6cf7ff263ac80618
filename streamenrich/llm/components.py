"""Connected components of a graph too large for one machine.

Alternating star operations point every node at its smallest known neighbour,
first among larger neighbours, then among smaller ones, until only stars are
left. The edges never outgrow the input, and each pass is written out, so a
lost executor costs no more than the pass at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamenrich.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """For ``edges`` (a, b) of longs: node, root (smallest node reachable), for all nodes but the roots."""
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = stored(links.filter("node <> root").distinct(), "component-links")
    while not _only_stars(links):
        links = stored(_to_smaller(_to_larger(links)), "component-links")
    return links


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.select("node", F.col("root").alias("other")).union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    near = both.join(least, "node").filter("other > node")
    return near.select(F.col("other").alias("node"), F.least("node", "least").alias("root")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    near = links.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return near.union(least).distinct()


def _only_stars(links: DataFrame) -> bool:
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("root", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
