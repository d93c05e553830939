"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.storage import stored

LINKS_PER_TASK = 50_000


def _state(links: DataFrame) -> tuple[bool, int]:
    """Whether the links are settled, and their number.

    Settled links are stars around each component's smallest node: every high end
    has one link and is no low end.
    """
    up, down = (F.struct(F.col(end).alias("node"), F.lit(k).alias("up")) for end, k in (("high", 1), ("low", 0)))
    ends = links.select(F.explode(F.array(up, down)).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.count("*").alias("n"))
    loose, n = nodes.agg(F.count_if(F.expr("ups > 1 or (ups = 1 and n > 1)")), F.sum("ups")).first()
    return loose == 0, n or 0


def _towards_minimum(pairs: DataFrame, parts: int) -> DataFrame:
    """For each ``node``, its smallest neighbour or itself.

    The result is stored so that the join after it has a plain shuffle on both
    sides, which adaptive execution can split where one node has most links.
    """
    return stored(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))).coalesce(parts)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``edges`` has the long columns ``a`` and ``b``; null ends and self-links are
    ignored, and repeated links count once.  Returns ``node`` and ``component``,
    the smallest node that can be reached.  Each round turns the links into
    flatter stars around small nodes (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014); long chains take a number of rounds that grows
    with the logarithm of their length.
    """
    links = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while True:
        settled, n = _state(links)
        if settled:
            break
        # Links are far fewer than documents, so they are read back in fewer, fuller tasks.
        parts = n // LINKS_PER_TASK + 1
        links = links.coalesce(parts)
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        upward = (
            both.join(_towards_minimum(both, parts), "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        )
        upward = stored(upward).coalesce(parts)
        downward = upward.join(_towards_minimum(upward, parts), "node")
        links = stored(
            downward.select(F.explode(F.array("node", "other")).alias("high"), F.col("lowest").alias("low"))
            .where("high <> low")
            .distinct()
        )
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
