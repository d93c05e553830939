"""Links inside groups of any size, compared in blocks of bounded size.

Candidate search leaves groups of rows that may be similar.  Most groups are
small, but one may hold a third of all rows.  The functions here find links
whose connected components are those of all similar pairs in the group,
without writing out all pairs and without gathering a group in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.components import connected_components
from climetrics.llm.storage import stored

BLOCK = 128
PIVOTS = 32

# Given the payloads of a block, returns a function of a row's position and an
# array of other positions that says which of the others are similar to it.
Kernel = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def _spanning_links(ids: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list, list]:
    """Links of a spanning forest over all similar pairs of one block.

    A row is compared only with rows that no earlier row has reached, so a
    block of mutual near copies takes one pass and not all pairs.
    """
    left, right = [], []
    waiting = np.arange(len(ids))
    while len(waiting) > 1:
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            row = reached.pop()
            hit = similar(row, waiting)
            found = waiting[hit]
            left.extend([ids[row]] * len(found))
            right.extend(ids[found])
            reached.extend(found.tolist())
            waiting = waiting[~hit]
    return left, right


def _block_links(cells: DataFrame, kernel: Kernel) -> DataFrame:
    """Spanning links of each cell; ``cells`` has the columns cell, id and payload."""

    def search(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
        left, right = [], []
        if len(ids) > 1:
            left, right = _spanning_links(ids, kernel(table.column("payload").take(pa.array(first)).to_pylist()))
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return cells.select("cell", "id", "payload").groupBy("cell").applyInArrow(search, "a long, b long")


def group_links(rows: DataFrame, kernel: Kernel, block: int = BLOCK, pivots: int = PIVOTS) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar rows of each group.

    ``rows`` has the columns group (long), id (long) and payload (binary); a row
    may be in several groups.  Groups of up to ``block`` rows are compared in one
    piece.  A larger group is dealt into blocks that also get a few common pivot
    rows: this connects a group of near copies in one pass over its rows.  The
    rows outside the group's largest component are then compared with every
    block of the group, which finds each link that the pivots could not show.
    Only links inside that largest component are skipped, and its rows are
    connected already.
    """
    rows = stored(rows)
    order = F.xxhash64("id", F.lit(7))
    sizes = rows.groupBy("group").agg(F.count("*").alias("n"))
    large = stored(sizes.where(f"n > {block}"))
    whole = rows.join(large, "group", "left_anti").select(F.col("group").alias("cell"), "id", "payload")
    found = _block_links(whole, kernel)
    if large.isEmpty():
        return found

    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = stored(rows.join(large, "group").withColumn("blocks", blocks).withColumn("block", F.pmod(order, "blocks").cast("int")))
    # A row is a pivot if its hash is in the lowest pivots / n of all hash values.
    limit = F.lit(2.0**64) * pivots / F.col("n") - 2.0**63
    common = dealt.where(F.xxhash64("id", F.lit(11)).cast("double") <= limit)
    spread = common.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("group", "block", F.lit(0)).alias("cell")
    columns = [cell, "id", "payload"]
    near = stored(_block_links(dealt.select(*columns).unionByName(spread.select(*columns)), kernel))

    parts = connected_components(near)
    known = dealt.select("group", "id", "blocks", "block").join(parts, F.col("id") == F.col("node"), "left")
    known = stored(known.select("group", "id", F.coalesce("component", "id").alias("component")))
    largest = (
        known.groupBy("group", "component").agg(F.count("*").alias("n"))
        .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    )
    outside = known.join(stored(largest), "group").where("component <> main").select("group", "id")
    rest = stored(dealt.join(outside, ["group", "id"], "left_semi"))
    # Outside rows are dealt into blocks of their own; each meets every block of its group.
    groups = stored(rest.groupBy("group").agg(F.count("*").alias("n_rest")).withColumn("rest_blocks", F.ceil(F.col("n_rest") / block).cast("int")))
    meeting = F.xxhash64("group", "block", "rest_block", F.lit(1)).alias("cell")
    columns = [meeting, "id", "payload"]
    ours = (
        rest.join(groups, "group")
        .withColumn("rest_block", F.pmod(F.xxhash64("id", F.lit(13)), "rest_blocks").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*columns)
    )
    theirs = (
        dealt.join(groups, "group")
        .withColumn("rest_block", F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)))
        .select(*columns)
    )
    return found.unionByName(near).unionByName(_block_links(ours.unionByName(theirs), kernel))
