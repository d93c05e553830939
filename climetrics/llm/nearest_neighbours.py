"""Nearest neighbours by a block matrix join on quantised vectors.

Queries and candidates are dealt into blocks, and each pair of blocks is one
matrix product of 8-bit numbers.  The norms of what rounding took away bound
the error of every product, so only candidates that may still belong to the
nearest are computed again, in double precision on the original vectors.
The result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.llm.vectors import matrices, usable_vectors

NEIGHBOURS = 20
BLOCK = 16_384
LEAST_CELLS = 64
_STRIP = 128


def _quantised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the norms of the rounded rows and of the rounding errors."""
    scale = np.abs(matrix).max(axis=1) / 127
    codes = np.rint(matrix / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    norm = lambda m: np.sqrt((m * m).sum(axis=1))
    return codes, scale, norm(rounded), norm(matrix - rounded)


def _nearest_in_cell(queries, query_ids, candidates, ids, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best ids and scores in this cell, best first, ties to the smaller id."""
    q_codes, q_scale, q_norm, q_error = _quantised(queries)
    c_codes, c_scale, c_norm, c_error = _quantised(candidates)
    # Sums of 8-bit products are whole numbers that these float types hold exactly.
    kind = np.float32 if queries.shape[1] * 127 * 127 < 2**24 else np.float64
    c_codes = c_codes.astype(kind).T
    for start in range(0, len(queries), _STRIP):
        part = slice(start, start + _STRIP)
        about = (q_codes[part].astype(kind) @ c_codes) * q_scale[part, None] * c_scale[None, :]
        error = q_norm[part, None] * c_error[None, :] + q_error[part, None] * (c_norm + c_error)[None, :]
        error = error * (1 + 1e-6) + 1e-6 * np.abs(about) + 1e-300
        own = query_ids[part, None] == ids[None, :]
        low = np.where(own, -np.inf, about - error)
        bound = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        rows, columns = np.nonzero((about + error >= bound[:, None]) & ~own)
        cuts = np.searchsorted(rows, np.arange(len(low) + 1))
        for row in range(len(low)):
            some = columns[cuts[row] : cuts[row + 1]]
            # Each sum runs over one row alone, so equal vectors get equal scores.
            scores = (candidates[some] * queries[start + row]).sum(axis=1)
            best = np.lexsort((ids[some], -scores))[:k]
            yield int(query_ids[start + row]), ids[some][best], scores[best]


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        asks = table.column("is_query").to_numpy()
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        for rows, matrix in matrices(ids, table.column("vector").combine_chunks()).values():
            ask = asks[rows]
            if ask.any() and not ask.all():
                found += _nearest_in_cell(matrix[ask], ids[rows][ask], matrix[~ask], ids[rows][~ask], k)
        sizes = [len(near) for _, near, _ in found]
        return pa.table(
            {
                "query_id": pa.array(np.repeat(np.array([q for q, _, _ in found], np.int64), sizes)),
                "vec_id": pa.array(np.concatenate([near for _, near, _ in found] or [[]]).astype(np.int64)),
                "score": pa.array(np.concatenate([scores for _, _, scores in found] or [[]]).astype(np.float64)),
            }
        )

    return search


def _merge(k: int):
    """Merges the lists that the cells found for a query."""

    def merge(table: pa.Table) -> pa.Table:
        best = heapq.nsmallest(k, zip((-table.column("score").to_numpy()).tolist(), table.column("vec_id").to_pylist()))
        return pa.table(
            {
                "query_id": table.column("query_id").slice(0, len(best)),
                "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                "vec_id": pa.array([i for _, i in best], pa.int64()),
                "score": pa.array([-s for s, _ in best], pa.float64()),
            }
        )

    return merge


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables need ``vec_id`` (unique, never null) and ``embedding`` (array of
    numbers); other columns are ignored.  A candidate with the query's own id
    is left out.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``,
    nearest first, ties to the smaller vec_id; a query with fewer candidates gets
    them all.  Vectors that are null, zero or hold null or non-finite components
    take no part, and only vectors of equal length are compared.
    """
    queries, candidates = usable_vectors(queries), usable_vectors(candidates)
    ask_blocks = max(1, math.ceil(queries.count() / BLOCK))
    # At least so many cells that the work spreads where the tables are small.
    blocks = max(math.ceil(candidates.count() / BLOCK), math.ceil(LEAST_CELLS / ask_blocks))

    def dealt(df: DataFrame, own: int, others: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        cell = F.col("block") * F.lit(others) + F.col("other") if is_query else F.col("other") * F.lit(own) + F.col("block")
        return df.select("id", "vector", block.alias("block"), other).select(cell.cast("long").alias("cell"), "id", "vector", F.lit(is_query).alias("is_query"))

    rows = dealt(queries, ask_blocks, blocks, True).unionByName(dealt(candidates, blocks, ask_blocks, False))
    found = rows.groupBy("cell").applyInArrow(_search(k), "query_id long, vec_id long, score double")
    return found.groupBy("query_id").applyInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")
