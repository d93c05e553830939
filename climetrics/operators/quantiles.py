"""Exact and approximate quantiles as aggregates.

``lower_quantile`` is the smallest value v with at least a fraction p of the
values <= v (``percentile_disc``): always a data value.  Spark aggregates it
as a value-to-count map, so its memory grows with the number of distinct
values, not rows; measures recorded to two decimals have few.
``lower_quantile_row`` gives the same value of a whole table, however many
distinct values it has.  The approximate forms use ``percentile_approx`` (a mergeable quantile sketch)
whose rank error is 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank error of 1 / 10,000 of the group size: well inside a 1% bound.
DEFAULT_ACCURACY = 10_000


def lower_quantile(col: str, p: float) -> Column:
    """Aggregate: smallest value with at least ``p`` of the non-NULL values at or below it."""
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{col}`)")


def lower_quantile_row(df: DataFrame, col: str, p: float, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row: ``value``, the smallest with at least ``p`` of the non-NULL values at or below it, and ``value_count``.

    A sketch first narrows the range in which the quantile lies.  Then the values are
    counted: one by one inside the range, together on either side of it.  So the single
    task that orders the counts sees about 4 / ``accuracy`` of the values, not all.
    Without values, ``value`` is NULL and ``value_count`` 0.
    """
    values = df.select(F.col(col).alias("value")).where("value IS NOT NULL")
    # Twice the sketch's rank error on either side.
    margin = 2.0 / accuracy
    ends = values.agg(F.percentile_approx("value", [max(p - margin, 0.0), min(p + margin, 1.0)], accuracy)).scalar()
    low = ends[0] if p > margin else F.lit(None)
    high = ends[1] if p + margin < 1 else F.lit(None)
    side = F.when(F.col("value") < low, -1).when(F.col("value") > high, 1).otherwise(0)
    counts = (
        values.select(side.alias("side"), "value")
        .groupBy("side", F.when(F.col("side") == 0, F.col("value")).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    everything = Window.partitionBy()
    ranked = counts.select(
        "side", "value", F.sum("n").over(everything.orderBy("side", "value")).alias("up_to"), F.sum("n").over(everything).alias("total")
    )
    reached = (F.col("side") == 0) & (F.col("up_to") >= F.lit(float(p)) * F.col("total"))
    return ranked.agg(F.min(F.when(reached, F.col("value"))).alias("value"), F.coalesce(F.max("total"), F.lit(0)).alias("value_count"))


def approx_quantile(col: str, p, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate: approximate quantile(s) of a column (a data value, rank error 1/accuracy)."""
    return F.percentile_approx(col, p, accuracy)
