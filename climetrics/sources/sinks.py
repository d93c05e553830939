"""Writers for reports and tables.

All writers overwrite their target, so rerunning a job replaces its output.
Single-file output is only for small reports, and only its write is serial; typed tables
are written in parallel, partitioned by year where later reads filter on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.ml.linalg import VectorUDT


def drop_vector_columns(df: DataFrame) -> DataFrame:
    """Removes ML vector (and other non-CSV) columns before a CSV write."""
    keep = [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, (VectorUDT, ArrayType, StructType))
    ]
    return df.select(*keep)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwriting CSV with a header; one file for small reports."""
    out = drop_vector_columns(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def write_text_lines(lines: DataFrame, path: str, single_file: bool = True) -> None:
    """Writes a one-column DataFrame of text lines, overwriting."""
    out = lines.repartition(1) if single_file else lines
    out.write.mode("overwrite").text(path)


def tab_separated(keys: list[Column], values: list[Column]) -> Column:
    """A ``key<TAB>value`` line: comma-joined keys, a tab, then comma-joined values."""
    return F.concat(F.concat_ws(",", *keys), F.lit("\t"), F.concat_ws(", ", *values))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str = "year",
    dynamic: bool = False,
) -> None:
    """Parquet partitioned by a column; ``dynamic`` rewrites only the partitions present in ``df``.

    Rows are gathered by the partition column, and adaptive execution splits a large
    year between tasks, so files are few and of even size.
    """
    writer = df.hint("rebalance", F.col(partition_by)).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(path)
