"""Year-partitioned Parquet tables written from micro-batches.

``upsert_rows`` replaces the rows of the keys present in an update: it reads
back only the partitions (by default year and month) the update touches, keeps the other rows of those
partitions, adds the update and rewrites those partitions with dynamic
partition overwrite.  The combined rows are checkpointed first, so the
rewrite never reads the files it replaces.

``append_new`` appends rows whose keys the table does not hold yet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.session import checkpoint_root


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _columns(partition_by) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def _write(df: DataFrame, path: str, partition_by) -> None:
    parts = _columns(partition_by)
    (
        # Few files per partition; adaptive execution splits a large one.  Streams that keep
        # state run without it: Spark then drops the hint, and the plain repartitioning stays.
        df.repartition(*parts)
        .hint("rebalance", *map(F.col, parts))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def upsert_rows(
    spark: SparkSession, path: str, updates: DataFrame, key: list[str], partition_by=("year", "month")
) -> None:
    """Replaces (or inserts) the rows of ``updates`` by ``key``.

    ``partition_by`` (a column or columns, all part of the key) names the
    table's partitions; only those present in ``updates`` are rewritten.
    """
    parts = _columns(partition_by)
    existing = read_table(spark, path)
    if existing is None:
        _write(updates, path, parts)
        return
    checkpoint_root(spark)
    touched = updates.select(*parts).distinct()
    kept = (
        existing.join(touched, parts, "left_semi")
        .join(updates.select(*key), key, "left_anti")
        .select(*updates.columns)
    )
    merged = kept.unionByName(updates).checkpoint(eager=True)
    _write(merged, path, parts)


def append_new(spark: SparkSession, path: str, rows: DataFrame, key: list[str], partition_by: str = "year") -> None:
    """Appends the rows whose key is not yet in the table (a replayed batch adds nothing)."""
    existing = read_table(spark, path)
    if existing is not None:
        touched = rows.select(partition_by).distinct()
        present = existing.join(touched, partition_by, "left_semi").select(*key)
        rows = rows.join(present, key, "left_anti")
    rows.hint("rebalance", F.col(partition_by)).write.mode("append").partitionBy(partition_by).parquet(path)
