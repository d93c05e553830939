"""How the current monthly summary came about: as known at any moment, and day by day.

Every arrival may change which value of a site-day is current.  ``site_day_changes`` turns the
feed into those changes only; adding them up in order gives the summary at any moment,
and adding up those of one day says what that day changed.  A site that re-sends its days often
is spread over its site-days, so it never lies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetrics.functions.rounding import EXACT_SUM
from climetrics.operators.cleaning import typed_observations
from climetrics.operators.districts import with_district
from climetrics.plans.climate import REFERENCE_YEARS
from climetrics.streaming.tables import read_table, upsert_rows

MONTH = ["location_id", "year", "month"]
CHANGES = ["site_days_change", "precipitation_hours_change", "temperature_sum_change"]


def site_day_changes(obs: DataFrame, moment: Column, years=REFERENCE_YEARS) -> DataFrame:
    """One row per site-day and ``moment`` at which it starts or stops to count or changes its values.

    A site-day counts while its latest-arrived row has both a temperature and precipitation hours.
    The columns of ``CHANGES`` (exact decimals) hold its values after the moment less those before.
    ``moment`` groups arrivals: their exact time or, for example, their date.
    """
    typed = typed_observations(obs, ["temperature_2m_mean", "precipitation_hours"]).where(F.col("year").between(*years))
    latest = F.max(F.struct("ingested_at", "temperature_2m_mean", "precipitation_hours")).alias("_row")
    versions = typed.groupBy(*MONTH, "record_date", moment.alias("moment")).agg(latest)
    values = [F.col("_row.precipitation_hours").cast(EXACT_SUM), F.col("_row.temperature_2m_mean").cast(EXACT_SUM)]
    counts = values[0].isNotNull() & values[1].isNotNull()
    states = versions.withColumn("_now", F.when(counts, F.struct(F.lit(1).alias("n"), values[0].alias("hours"), values[1].alias("temperature"))))
    before = F.lag("_now").over(Window.partitionBy("location_id", "record_date").orderBy("moment"))
    changed = states.withColumn("_before", before).where(~F.col("_now").eqNullSafe(F.col("_before")))

    def change(part: str) -> Column:
        return F.coalesce(F.col(f"_now.{part}"), F.lit(0)) - F.coalesce(F.col(f"_before.{part}"), F.lit(0))

    return changed.select(*MONTH, "record_date", "moment", *[change(p).alias(c) for p, c in zip(("n", "hours", "temperature"), CHANGES)])


def monthly_summary_history(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """The current monthly summary of every period in which the same site-days counted with the same values.

    A period lasts from ``known_from`` until just before ``known_to``, which is null in the last one.
    """
    changes = site_day_changes(obs, F.col("ingested_at"))
    moments = changes.groupBy(*MONTH, "moment").agg(*[F.sum(c).alias(c) for c in CHANGES])
    # A site's month has at most as many rows as moments that changed it.
    month = Window.partitionBy(*MONTH).orderBy("moment")
    so_far = month.rowsBetween(Window.unboundedPreceding, 0)
    days, hours, temperatures = (F.sum(c).over(so_far) for c in CHANGES)
    periods = moments.select(
        *MONTH,
        F.col("moment").alias("known_from"),
        F.lead("moment").over(month).alias("known_to"),
        days.cast("long").alias("site_days"),
        hours.cast("double").alias("total_precipitation_hours"),
        temperatures.cast("double").alias("_temperatures"),
    ).where(F.col("site_days") > 0)
    return with_district(periods, sites).select(
        "location_id", "district", "year", "month", "known_from", "known_to", "site_days", "total_precipitation_hours",
        (F.col("_temperatures") / F.col("site_days")).alias("mean_temperature"),
    )


def summary_known_at(history: DataFrame, moment) -> DataFrame:
    """The monthly summary as it stood at ``moment``, from the rows of ``monthly_summary_history``."""
    at = F.lit(moment)
    lasting = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(lasting).drop("known_from", "known_to")


def monthly_summary_increments(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """By how much each day's arrivals changed the current monthly summary of each site and month."""
    # Arrival days are UTC days, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / 86_400_000_000).cast("int"))
    changes = site_day_changes(obs, day).withColumnRenamed("moment", "arrival_date")
    daily = changes.groupBy("arrival_date", *MONTH).agg(*[F.sum(c).alias(c) for c in CHANGES])
    return with_district(daily, sites).select(
        "arrival_date", *MONTH, F.col(CHANGES[0]).cast("long").alias(CHANGES[0]),
        *[F.round(F.col(c).cast("double"), 6).alias(c) for c in CHANGES[1:]],
    )


def apply_increments(spark: SparkSession, table_dir: str, increments: DataFrame) -> None:
    """Adds increments to the monthly summary stored at ``table_dir``.

    Every row remembers the last arrival day it took in and skips days up to that one, so days
    must come in order, and applying a day again changes nothing, also after a failure
    halfway.  Only months that the increments touch are rewritten.
    """
    stored = read_table(spark, table_dir)
    if stored is None:
        old = spark.createDataFrame([], "location_id long, year int, month int, site_days long, total_precipitation_hours double, temperature_sum double, last_arrival_date date")
    else:
        old = stored.withColumns({"year": F.col("year").cast("int"), "month": F.col("month").cast("int")})
    joined = increments.join(old, MONTH, "left")
    new = joined.where(F.col("last_arrival_date").isNull() | (F.col("arrival_date") > F.col("last_arrival_date")))
    totals = {"site_days": CHANGES[0], "total_precipitation_hours": CHANGES[1], "temperature_sum": CHANGES[2]}
    sums = [(F.coalesce(F.first(old_name), F.lit(0)) + F.sum(change)).alias(old_name) for old_name, change in totals.items()]
    updates = new.groupBy(*MONTH).agg(*sums, F.max("arrival_date").alias("last_arrival_date"))
    upsert_rows(spark, table_dir, updates.select(*old.columns), MONTH)


def stored_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored summary's months that still count, with their mean temperature."""
    return spark.read.parquet(table_dir).where("site_days > 0").select(
        "location_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "site_days",
        F.round("total_precipitation_hours", 6).alias("total_precipitation_hours"),
        (F.col("temperature_sum") / F.col("site_days")).alias("mean_temperature"),
    )
