"""Runs of consecutive calendar days (gaps and islands).

Given one row per site-day, rows that satisfy a condition are numbered in
date order within their site; for consecutive days the difference between
the day number and the row number is constant, so it identifies the run.
The window is partitioned by site over one row per day, so a partition
holds at most one row per calendar day of that site, however many versions
the feed delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    site_days: DataFrame, flag: str, key: str = "location_id", date: str = "record_date"
) -> DataFrame:
    """Rows where ``flag`` is true, with ``_run``: an id shared by each run of consecutive days."""
    w = Window.partitionBy(key).orderBy(date)
    return (
        site_days.where(F.col(flag))
        .withColumn("_run", F.unix_date(date) - F.row_number().over(w))
    )


def run_extents(runs: DataFrame, key: str = "location_id", date: str = "record_date", *aggs) -> DataFrame:
    """One row per run: start_date, end_date, days and any extra aggregates."""
    return runs.groupBy(key, "_run").agg(
        F.min(date).alias("start_date"),
        F.max(date).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *aggs,
    )
