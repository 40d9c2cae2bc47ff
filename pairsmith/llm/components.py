"""Connected components of a graph held as a table of links.

The graph is rewritten into stars round by round: every node hands its
neighbours on to the smallest node it knows, first those above it, then those
below. Each step reads tables stored in the shared work folder, so a lost
executor repeats one step and Spark can split the join partitions of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.session import materialize, work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to the smallest node it can reach.

    Returns ``node`` and ``root``, one row per node that has a link to another
    node. Links with a null end and links from a node to itself are ignored;
    repeated links count once. No links give no rows.
    """
    folder = work_dir(links.sparkSession, "components")
    edges = materialize(_tidy(links.select("a", "b")), f"{folder}/links")
    state, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(_tidy(_hand_on(both, F.col("b") > F.col("a"), f"{folder}/{step}-up")), f"{folder}/{step}-large")
        edges = materialize(_tidy(_hand_on(edges, F.lit(True), f"{folder}/{step}-down")), f"{folder}/{step}-small")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, step = now, step + 1


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hand_on(edges: DataFrame, chosen, path: str) -> DataFrame:
    """Link the chosen neighbours ``b`` of every node ``a``, and ``a`` itself, to the smallest of them all."""
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")), path)
    moved = edges.filter(chosen).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))
