"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
direction; vectors near a split go to both sides, so close pairs seldom part.
Vectors are compared within leaves only, and a link needs a cosine of at least
``threshold`` in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.blocks import BLOCK, group_links
from climetrics.llm.components import connected_components
from climetrics.llm.storage import stored
from climetrics.llm.vectors import matrices, unit_rows, usable_vectors

THRESHOLD = 0.95
TREES = 8
LEAF = 256
# Splits are placed by the medians of at most this many vectors; all vectors are routed.
SAMPLE = 20_000
_LEAST_SAMPLES = 32
_LEAF_BLOCK = 1024


@dataclass
class Forest:
    """Random directions by tree and level, and split points by tree, level and node."""

    dimension: int
    directions: np.ndarray
    splits: list[list[np.ndarray]]
    margin: float

    def leaves(self, unit: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each tree: its number, row positions and the leaf of each; spilled rows come more than once."""
        for tree, levels in enumerate(self.splits):
            heights = unit @ self.directions[tree].T
            rows, nodes = np.arange(len(unit)), np.zeros(len(unit), np.int64)
            for level, points in enumerate(levels):
                above = heights[rows, level] - points[nodes if len(points) > 1 else 0]
                left, right = above <= self.margin, above >= -self.margin
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            yield tree, rows, nodes


def fit_forest(sample: np.ndarray, total: int, threshold: float, trees: int, seed: int = 5) -> Forest:
    """A forest for ``total`` vectors of which ``sample`` holds some, scaled to length one.

    Nodes that hold fewer than 32 sampled vectors are split at the median of all
    sampled vectors; leaves then differ more in size, which costs no link.
    """
    dimension = sample.shape[1]
    depth = max(0, math.ceil(math.log2(max(total, 1) / LEAF)))
    random = np.random.default_rng(seed)
    directions = random.normal(size=(trees, depth, dimension))
    directions /= np.sqrt((directions**2).sum(axis=2, keepdims=True))
    splits = []
    for tree in range(trees):
        heights = sample @ directions[tree].T
        nodes = np.zeros(len(sample), np.int64)
        levels = []
        for level in range(depth):
            middle = float(np.median(heights[:, level]))
            if len(sample) < _LEAST_SAMPLES << level:
                levels.append(np.array([middle]))
                continue
            points = np.full(1 << level, middle)
            for node in range(1 << level):
                inside = heights[nodes == node, level]
                if len(inside) >= _LEAST_SAMPLES:
                    points[node] = np.median(inside)
            nodes = 2 * nodes + (heights[:, level] > points[nodes])
            levels.append(points)
        splits.append(levels)
    # Half the usual distance, along a random direction, of two vectors at the threshold.
    margin = 0.5 * math.sqrt(max(0.0, 2 - 2 * threshold) / dimension)
    return Forest(dimension, directions, splits, margin)


def cosine_kernel(threshold: float):
    """Compares unit vectors, packed as doubles, one against many."""

    def kernel(payloads: list[bytes]):
        matrix = np.frombuffer(b"".join(payloads), np.float64).reshape(len(payloads), -1)
        # A block is small, so all its cosines come from one matrix product.
        near = matrix @ matrix.T >= threshold
        return lambda row, others: near[row, others]

    return kernel


def _packed_leaves(forests: dict[int, Forest]):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for dimension, (rows, matrix) in matrices(ids, batch.column(1)).items():
                unit = unit_rows(matrix)
                packed = pa.array([row.tobytes() for row in unit], pa.binary())
                for tree, place, leaf in forests[dimension].leaves(unit):
                    for start in range(0, len(place), 10_000):
                        part = place[start : start + 10_000]
                        group = (leaf[start : start + 10_000] * TREES + tree) * 65_536 + dimension
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(group), pa.array(ids[rows[part]]), packed.take(pa.array(part))], ["group", "id", "payload"]
                        )

    return route


def _count_links(threshold: float):
    """Links of each vector within one cell: a block with itself, or two blocks with each other."""

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        second = table.column("second").to_numpy()
        ((_, matrix),) = matrices(ids, table.column("vector").combine_chunks()).values()
        unit = unit_rows(matrix)
        if second.any():
            linked = unit[~second] @ unit[second].T >= threshold
            links = np.zeros(len(ids), np.int64)
            links[~second], links[second] = linked @ copies[second], copies[~second] @ linked
        else:
            linked = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            links = linked @ copies
        return pa.table({"id": pa.array(ids), "links": pa.array(links, pa.int64())})

    return count


def _links_within(members: DataFrame, threshold: float) -> DataFrame:
    """Number of links of each vector to others of its component, compared block by block."""
    sizes = stored(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    placed = (
        members.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
            "id", "copies", "vector", (F.col("block") > F.col("other")).alias("second"),
        )
    )
    counted = placed.groupBy("cell").applyInArrow(_count_links(threshold), "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def embedding_classes(embeddings: DataFrame, threshold: float = THRESHOLD, trees: int = TREES) -> DataFrame:
    """Links and connected components of near-equal embeddings.

    ``embeddings`` needs ``vec_id`` (unique, never null) and ``embedding`` (array
    of numbers); other columns are ignored.  Returns one row per vector:
    ``vec_id``, ``n_links`` (other vectors with a cosine of at least ``threshold``
    within its component), ``component_id`` (the smallest vec_id reachable by
    links, itself included) and ``kept`` (whether that is the vector itself).

    Vectors that are null, zero or hold null or non-finite components link with
    nothing, and vectors of different length do not link.  An empty table gives
    an empty result.
    """
    vectors = usable_vectors(embeddings)
    # Equal vectors are compared once, as the one with the smallest id.
    distinct = stored(vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = {r["d"]: r["n"] for r in distinct.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).collect()}
    forests = {}
    for dimension, total in sizes.items():
        own = distinct.where(F.size("vector") == dimension).select("vector")
        share = min(1.0, SAMPLE / total)
        some = own.where(F.xxhash64("vector").cast("double") < (2 * share - 1) * 2.0**63).limit(2 * SAMPLE).collect()
        some = some or own.limit(1).collect()
        forests[dimension] = fit_forest(unit_rows(np.array([r[0] for r in some])), total, threshold, trees)
    leaves = distinct.select("id", "vector").mapInArrow(_packed_leaves(forests), "group long, id long, payload binary")
    links = group_links(leaves, cosine_kernel(threshold), block=_LEAF_BLOCK)
    classes = stored(connected_components(links))
    members = distinct.join(classes, F.col("id") == F.col("node")).select("component", "id", "copies", "vector")
    counted = _links_within(members, threshold)
    named = stored(
        distinct.join(classes, F.col("id") == F.col("node"), "left")
        .join(counted, "id", "left")
        .select(
            "vector", F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    found = vectors.join(named, "vector").select("id", "n_links", "component_id")
    own = F.col("vec_id").cast("long")
    return (
        embeddings.select("vec_id")
        .join(found, own == F.col("id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", own).alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
