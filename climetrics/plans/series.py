"""Per-site daily series: rolling totals and spells.

Each site-day first takes its current row (latest arrival, then the
largest value of the measure), so re-sent versions never double a day.
The rolling and run computations then work on one row per site-day in
windows partitioned by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetrics.functions.rounding import EXACT_SUM, exact_sum
from climetrics.operators.cleaning import typed_observations
from climetrics.operators.districts import with_district
from climetrics.operators.runs import consecutive_runs, run_extents
from climetrics.operators.versions import current_rows


def current_measure(obs: DataFrame, measure: str) -> DataFrame:
    """One row per site-day: the current row's measure, with the year of the day."""
    typed = typed_observations(obs, [measure])
    return current_rows(typed, tie_breakers=[measure], payload=["year"])


def _earliest_at_max(value: str, date: str):
    """Aggregate struct: the largest value, and among equal values the earliest date."""
    return F.max(F.struct(F.col(value).alias("v"), (-F.unix_date(date)).alias("neg_day")))


def max_7day_precipitation(obs: DataFrame, days: int = 7) -> DataFrame:
    """Per site and year, the largest precipitation depth over ``days`` consecutive calendar days.

    Missing values and days without a row count as zero; the window ends on
    a day with a row and the result names the earliest such end day.
    """
    daily = current_measure(obs, "precipitation_sum").withColumn(
        "_mm", F.coalesce(F.col("precipitation_sum"), F.lit(0.0)).cast(EXACT_SUM)
    )
    w = Window.partitionBy("location_id").orderBy(F.unix_date("record_date")).rangeBetween(-(days - 1), 0)
    rolling = daily.withColumn("_total", F.sum("_mm").over(w).cast(EXACT_SUM))
    best = rolling.groupBy("location_id", "year").agg(_earliest_at_max("_total", "record_date").alias("_b"))
    return best.select(
        "location_id",
        "year",
        F.col("_b.v").cast("double").alias("max_7day_mm"),
        F.date_from_unix_date(-F.col("_b.neg_day")).alias("end_date"),
    )


def longest_dry_spell(obs: DataFrame) -> DataFrame:
    """Per site and year, the longest run of consecutive days with exactly zero precipitation.

    A spell belongs to the year of its first day; the earliest start wins ties.
    """
    daily = current_measure(obs, "precipitation_sum").withColumn(
        "_dry", F.coalesce(F.col("precipitation_sum") == 0, F.lit(False))
    )
    spells = run_extents(consecutive_runs(daily, "_dry"))
    best = spells.groupBy("location_id", F.year("start_date").alias("year")).agg(
        _earliest_at_max("days", "start_date").alias("_b")
    )
    return best.select(
        "location_id",
        "year",
        F.col("_b.v").cast("int").alias("longest_days"),
        F.date_from_unix_date(-F.col("_b.neg_day")).alias("start_date"),
    )


def hot_day_spells(obs: DataFrame, threshold: float, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a daily maximum above ``threshold``."""
    daily = current_measure(obs, "temperature_2m_max").withColumn(
        "_hot", F.coalesce(F.col("temperature_2m_max") > threshold, F.lit(False))
    )
    spells = run_extents(
        consecutive_runs(daily, "_hot"),
        "location_id",
        "record_date",
        F.max("temperature_2m_max").alias("peak"),
    )
    return spells.where(F.col("days") >= min_days).select(
        "location_id", "start_date", "end_date", "days", "peak"
    )


def longest_wet_spell(obs: DataFrame) -> DataFrame:
    """Per site and year, the longest run of consecutive days with precipitation above zero.

    The wet counterpart of ``longest_dry_spell``: current rows, a missing day
    or value breaks a run, a run belongs to the year of its first day, and
    the earliest start wins ties.  ``total_mm`` is the run's depth.
    """
    daily = current_measure(obs, "precipitation_sum").withColumn(
        "_wet", F.coalesce(F.col("precipitation_sum") > 0, F.lit(False))
    )
    spells = run_extents(
        consecutive_runs(daily, "_wet"),
        "location_id",
        "record_date",
        F.sum(F.col("precipitation_sum").cast(EXACT_SUM)).alias("_mm"),
    )
    best = spells.groupBy("location_id", F.year("start_date").alias("year")).agg(
        F.max(
            F.struct(
                F.col("days").alias("v"),
                (-F.unix_date("start_date")).alias("neg_day"),
                F.col("_mm").alias("mm"),
            )
        ).alias("_b")
    )
    return best.select(
        "location_id",
        "year",
        F.col("_b.v").cast("int").alias("longest_days"),
        F.date_from_unix_date(-F.col("_b.neg_day")).alias("start_date"),
        F.col("_b.mm").cast("double").alias("total_mm"),
    )


def rainy_season_onset(obs: DataFrame, sites: DataFrame, least_mm: float = 75.0, days: int = 7) -> DataFrame:
    """Per district and year, the first day from April on that begins a wet week.

    A district's depth on a day is the mean over its sites' current rows; a day
    without values counts as dry.  The season begins on the first day with rain
    whose total over ``days`` days from that day on reaches ``least_mm``.  Years without
    a value in April have no row, as a later start would look like an onset; years
    without a wet week have a null onset.
    """
    site_days = current_measure(obs, "precipitation_sum").where(F.col("precipitation_sum").isNotNull())
    daily = with_district(site_days, sites).groupBy("district", "record_date").agg(F.avg("precipitation_sum").alias("_mm"))
    # One row per district and day, so a district's window stays small.
    ahead = Window.partitionBy("district").orderBy(F.unix_date("record_date")).rangeBetween(0, days - 1)
    totals = daily.withColumn("_total", F.sum("_mm").over(ahead)).withColumn("_month", F.month("record_date"))
    wet = (F.col("_month") >= 4) & (F.col("_mm") > 0) & (F.col("_total") >= least_mm - 1e-6)
    first = F.min(F.when(wet, F.struct("record_date", "_total")))
    years = totals.groupBy("district", F.year("record_date").alias("year")).agg(
        first.alias("_first"), F.max(F.col("_month") == 4).alias("_april")
    )
    return years.where("_april").select(
        "district", "year", F.col("_first.record_date").alias("onset_date"), F.col("_first._total").alias("total_mm")
    )


def drought_periods(obs: DataFrame, sites: DataFrame, below_percent: float = 75.0) -> DataFrame:
    """Per district, the runs of months whose three-month depth is under ``below_percent`` of normal.

    A month's depth is the mean over all site-days of the district with a value.  Its
    three-month depth needs that month and the two before, and its normal is the
    mean three-month depth of the same calendar month over all years.
    """
    daily = current_measure(obs, "precipitation_sum").where(F.col("precipitation_sum").isNotNull())
    per_site = daily.groupBy("location_id", F.trunc("record_date", "month").alias("_start")).agg(
        exact_sum("precipitation_sum").alias("_mm"), F.count(F.lit(1)).alias("_n")
    )
    months = with_district(per_site, sites).groupBy("district", "_start").agg(
        (F.sum("_mm").cast("double") / F.sum("_n")).alias("_depth")
    )
    months = months.withColumn("_no", F.year("_start") * 12 + F.month("_start"))
    # These windows run over one row per district and month.
    last_three = Window.partitionBy("district").orderBy("_no").rangeBetween(-2, 0)
    same_month = Window.partitionBy("district", F.month("_start"))
    depths = (
        months.withColumn("_months", F.count("_depth").over(last_three))
        .withColumn("_three", F.avg("_depth").over(last_three))
        .where(F.col("_months") == 3)
        .withColumn("_normal", F.avg("_three").over(same_month))
        .withColumn("_percent", F.when(F.col("_normal") > 0, F.round(100 * F.col("_three") / F.col("_normal"), 6)))
    )
    dry = depths.where(F.col("_percent") < below_percent)
    run = F.col("_no") - F.row_number().over(Window.partitionBy("district").orderBy("_no"))
    return (
        dry.withColumn("_run", run)
        .groupBy("district", "_run")
        .agg(
            F.min("_start").alias("start_month"),
            F.max("_start").alias("end_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.min("_percent").alias("lowest_percent"),
        )
        .drop("_run")
    )
