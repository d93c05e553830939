"""Connected components of links between rows.

Every round first ties each node's larger neighbours to the smallest one it knows, then its
smaller ones (Kiveris and others, "Connected Components in MapReduce and Beyond", 2014).  The
number of rounds grows with the logarithm of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.session import checkpoint_root


def _tied(edges: DataFrame) -> DataFrame:
    """One round over links (``a``, ``b``) with ``b`` the smaller end."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("_least", "a"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("_least"))
    smaller = larger.join(least, "a").where("b <> _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("_least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links (``a``, ``b``, longs).

    Nodes without a link to another one have no row.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = _tied(edges).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
