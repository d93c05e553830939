"""Top-k selection.

``top_n_per_group`` filters ``row_number() <= n`` over a window partitioned by
the group keys.  Spark plans this as a partial ``WindowGroupLimit`` before
the shuffle, so each task forwards at most ``n`` rows per group and a hot
group never lands whole in one task.  ``top_k`` is a global ``orderBy().limit``
(``TakeOrderedAndProject``) followed by the position number over those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: int, position: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; optional 1-based position column."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_position", F.row_number().over(w)).where(F.col("_position") <= n)
    if position:
        return out.withColumnRenamed("_position", position)
    return out.drop("_position")


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their position 1..k."""
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, so one partition is fine here.
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Competition rank (ties share a rank) within each group."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))
