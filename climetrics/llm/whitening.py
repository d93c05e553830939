"""Whitening of embeddings through the exact characteristic polynomial of their scatter.

Components become whole numbers, so the scatter matrix of all vectors is exact.  Its
characteristic polynomial is found modulo many primes (reduction to Hessenberg form),
one Spark row per prime, and put together by the Chinese remainder theorem.  All roots
are real, so sign variations count them exactly and halving isolates each one.  The
component of a root spans the null space of the scatter less that root; inverse
iteration with long fixed-point numbers finds it, also where roots lie close together.

What comes to the driver depends on the dimension alone: a matrix and its polynomial.
The work grows with the fourth power of the dimension, which suits up to a few hundred.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.storage import stored

SCALE = 1024
# Scaled entries stay below this size, so that sums over any table fit a decimal.
LARGEST = 2.0**40
# Bits behind the point of eigenvalues and components while they are worked out.
POINT = 96
PRIMES_PER_TASK = 16


def whole_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``entries`` (whole numbers, as doubles) of the vectors that take part."""
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * SCALE).cast("double"))
    safe = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) < LARGEST, F.lit(False)) & ~F.isnan(c.cast("double")))
    # ``when`` keeps entries that have no whole number from being converted.
    return df.select(F.col(id_column).alias("id"), F.when(safe, scaled).alias("entries")).where("size(entries) > 0")


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _gram(rows: np.ndarray) -> np.ndarray:
    """The exact product of ``rows`` transposed and itself, as Python integers."""
    at_once = 2**53 // int(max(1, np.abs(rows).max(initial=0))) ** 2
    if at_once == 0:
        whole = rows.astype(np.int64).astype(object)
        return whole.T @ whole
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), at_once):
        part = rows[start : start + at_once]
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def moments(vectors: DataFrame, dimension: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and sums of products of all vectors of ``dimension`` entries, exact."""
    upper = np.triu_indices(dimension + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension + 1,) * 2, object)
        for batch in batches:
            rows = _matrix(batch.column(0), dimension)
            total += _gram(np.hstack([rows, np.ones((len(rows), 1))]))
        values = pa.array([int(v) for v in total[upper]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), values], names=["i", "j", "value"])

    sums = vectors.select("entries").mapInArrow(partial, "i int, j int, value decimal(38, 0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    matrix = np.zeros((dimension + 1,) * 2, object)
    for row in sums.collect():
        matrix[row["i"], row["j"]] = matrix[row["j"], row["i"]] = int(row["value"])
    return matrix[-1, -1], list(matrix[-1, :-1]), matrix[:-1, :-1]


def _is_prime(n: int) -> bool:
    """Miller and Rabin's test, exact for these bases below 3,215,031,751."""
    d, s = n - 1, 0
    while d % 2 == 0:
        d, s = d // 2, s + 1
    for base in (2, 3, 5, 7):
        x = pow(base, d, n)
        if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(s - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial modulo a prime below 2^31, the highest power first."""
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for m in range(1, n - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        pivot = m + filled[0]
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m]) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k x k part, the constant first.
    parts = np.zeros((n + 1, n + 1), np.int64)
    parts[0, 0] = 1
    for k in range(1, n + 1):
        column = h[:k, k - 1].copy()
        below = 1
        for i in range(k - 2, -1, -1):
            below = below * int(h[i + 1, i]) % p
            column[i] = column[i] * below % p
        parts[k, 1:] = parts[k - 1, :-1]
        parts[k] = (parts[k] - (column[:, None] * parts[:k] % p).sum(axis=0)) % p
    return parts[n, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients, the highest power first, of a matrix without negative eigenvalues."""
    n, trace = len(matrix), int(np.trace(matrix))
    # Coefficient k is the sum of all products of k eigenvalues, up to its sign, and
    # largest where all of them are equal.
    bound = max(comb(n, k) * (trace**k // n**k + 1) for k in range(n + 1))
    primes, candidate = [], 2**31 - 1
    while prod(primes) <= bound:
        if _is_prime(candidate):
            primes.append(candidate)
        candidate -= 2
    numbers = [[int(v) for v in row] for row in matrix]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(numbers, object)
        for batch in batches:
            found = [polynomial_modulo(whole, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["prime", "coefficients"])

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(-(-len(primes) // PRIMES_PER_TASK))
    rows = tasks.mapInArrow(solve, "prime long, coefficients array<long>").collect()
    product = prod(primes)
    signed = [0] * (n + 1)
    for row in rows:
        rest = product // row["prime"]
        unit = rest * pow(rest, -1, row["prime"])
        for k, c in enumerate(row["coefficients"]):
            signed[k] += unit * (-c if k % 2 else c)
    return [(-1) ** k * (c % product) for k, c in enumerate(signed)]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots lie above ``x``: the sign variations once the origin is moved there."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += shifted[k - 1] * x
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """Up to ``most`` positive roots, largest first and repeated ones repeated, times 2^POINT."""
    scaled = [c << POINT * k for k, c in enumerate(polynomial)]

    def is_positive(x: int) -> bool:
        value = 0
        for c in scaled:
            value = value * x + c
        return value > 0

    top = -scaled[1] + 1
    roots: list[int] = []
    for place in range(1, min(most, _roots_above(scaled, 0)) + 1):
        low, high = 0, roots[-1] + 1 if roots else top
        above = {low: place, high: place - 1}
        above[low], above[high] = _roots_above(scaled, low), _roots_above(scaled, high)
        if above[high] >= place:
            roots.append(roots[-1])
            continue
        while high - low > 1 + (low >> 80):
            middle = (low + high) // 2
            if above[low] - above[high] == 1:
                # One root is left in between, where the sign changes.
                keeps = is_positive(middle) == (above[high] % 2 == 0)
                above[middle] = above[high] if keeps else above[low]
            else:
                above[middle] = _roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= place else (low, middle)
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a system of fixed-point numbers; a pivot of zero counts as the least number."""
    a = np.hstack([matrix, right[:, None]])
    n = len(a)
    for k in range(n):
        pivot = k + max(range(n - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1 :, k] << POINT) // a[k, k]
        a[k + 1 :, k:] -= (factors[:, None] * a[k, k:]) >> POINT
    out = np.zeros(n, object)
    for k in range(n - 1, -1, -1):
        out[k] = ((a[k, n] - ((a[k, k + 1 : n] * out[k + 1 :]).sum() >> POINT)) << POINT) // a[k, k]
    return out


def null_vector(matrix: np.ndarray, root: int, earlier: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of ``root`` at right angles to ``earlier`` ones, times 2^POINT."""
    n = len(matrix)
    shifted = (matrix << POINT) - root * np.eye(n, dtype=int).astype(object)
    vector = np.array([int(v) << POINT for v in np.random.default_rng(n + len(earlier)).integers(1, 1000, n)], object)
    for _ in range(3):
        vector = _solve(shifted, vector)
        for _ in range(2):
            vector = (vector << POINT) // isqrt(int((vector * vector).sum()))
            for other in earlier:
                vector = vector - ((vector * other).sum() * other >> 2 * POINT)
        vector = (vector << POINT) // isqrt(int((vector * vector).sum()))
    return vector


def _rows(vectors: DataFrame, n: int, sums: list[int], components: np.ndarray, scales: np.ndarray) -> DataFrame:
    """Per vector: ``id``, its exact ``deviation`` and its ``whitened`` coordinates."""
    centre = np.array([float(Fraction(s, n)) for s in sums])
    dimension = len(sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), dimension)
            size = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
            kind = np.int64 if dimension * size**2 < 2**63 else object
            off = rows.astype(np.int64).astype(kind) * n - np.array(sums, kind)
            deviation = pa.array([int(v) for v in (off * off).sum(axis=1)], pa.decimal128(38, 0))
            whitened = ((rows - centre) @ components) / scales
            lists = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), whitened.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], names=["id", "deviation", "whitened"])

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "entries").mapInArrow(project, f"id {id_type}, deviation decimal(38, 0), whitened array<double>")


def _identity_error(rows: DataFrame, n: int, size: int) -> float:
    """The largest entry of the whitened rows' covariance less the identity."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2)
        for batch in batches:
            part = _matrix(batch.column(0), size)
            part = np.hstack([part, np.ones((len(part), 1))])
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "value"])

    sums = rows.select("whitened").mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for row in sums.collect():
        total[row["place"]] = row["value"]
    total = total.reshape(size + 1, size + 1) / n
    return float(np.abs(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) - np.eye(size)).max())


def whiten(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", most: int = 8) -> DataFrame:
    """The first ``most`` whitened coordinates of every vector, one row per vector and component.

    An entry c counts as the whole number floor(1024 c).  Columns: the id,
    ``component`` (from 1, by falling variance), ``n`` (vectors fitted), ``deviation`` (the
    sum over dimensions of (n x - sum)^2, exact), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the whitened
    coordinates' covariance is from the identity; the same in every row).

    Vectors that are null or empty, or hold an entry that is null, not finite or
    1e9 or more in size, take no part, nor do those of another length than most have.
    Repeated ids and vectors count one by one.  A component without any variance has
    no rows, so a table with fewer than two different vectors gives none.  Other
    columns are not read.
    """
    spark = df.sparkSession
    id_type = df.select(F.col(id_column)).schema[0].dataType.simpleString()
    empty = spark.createDataFrame([], f"`{id_column}` {id_type}, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double")
    vectors = whole_vectors(df, id_column, vector)
    length = vectors.groupBy(F.size("entries").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return empty
    vectors = vectors.where(F.size("entries") == length["length"])
    n, sums, products = moments(vectors, length["length"])
    scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    if not scatter.any():
        return empty
    roots = largest_roots(characteristic_polynomial(spark, scatter), most)
    components: list[np.ndarray] = []
    for root in roots:
        components.append(null_vector(scatter, root, components))
    matrix = np.array([[int(v) / 2**POINT for v in c] for c in components]).T
    variances = [Fraction(root, 2**POINT * n * n) for root in roots]
    rows = stored(_rows(vectors, n, sums, matrix, np.sqrt([float(v) for v in variances])))
    error = _identity_error(rows, n, len(roots))
    total = Fraction(int(np.trace(scatter)), n * n)
    explained = F.array(*[F.lit(float(v / total)) for v in variances])
    return rows.select(F.col("id").alias(id_column), "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_column, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )
