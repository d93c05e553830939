"""Data-quality reports on the observation feed and the site list.

The feed repeats rows, re-delivers corrected site-days, delivers late and
carries unusable dates, NaN values and unknown sites.  These reports count
each defect so the feed's owners can act on it.  Distinct rows are found by
one aggregate over all columns (NULLs equal, NaN equal), whose output then
feeds the per-site and per-site-day counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetrics.functions.dates import midnight_epoch_seconds, feed_date
from climetrics.functions.measures import nan_to_null
from climetrics.operators.cleaning import typed_observations
from climetrics.operators.districts import listed_site_ids
from climetrics.schemas import MEASURES, OBSERVATIONS

ALL_COLUMNS = [f.name for f in OBSERVATIONS.fields]
LATE_AFTER_SECONDS = 2 * 86400


def distinct_rows(obs: DataFrame) -> DataFrame:
    """One row per distinct feed row (all columns), with ``_copies`` = its multiplicity."""
    return obs.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def _delay_micros(ingested_at: Column, date: Column) -> Column:
    """Microseconds from midnight UTC starting ``date`` until ``ingested_at``."""
    return F.unix_micros(ingested_at) - midnight_epoch_seconds(date) * 1_000_000


def observation_quality_report(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site: rows, bad dates, missing mean temperatures, NaN cells, repeats, corrections, late rows."""
    rows = distinct_rows(obs).withColumn("_d", feed_date(obs))
    copies = F.col("_copies")
    nan_cells = sum(F.when(F.isnan(m), 1).otherwise(0) for m in MEASURES)
    late = (
        F.col("_d").isNotNull()
        & (_delay_micros(F.col("ingested_at"), F.col("_d")) > LATE_AFTER_SECONDS * 1_000_000)
    )
    # Per site-day first, which also tells the days with several versions, then per site.
    per_day = rows.groupBy("location_id", "_d").agg(
        F.sum(copies).alias("row_count"),
        F.sum(F.when(F.col("_d").isNull(), copies).otherwise(0)).alias("bad_dates"),
        F.sum(
            F.when(
                F.col("temperature_2m_mean").isNull() | F.isnan("temperature_2m_mean"), copies
            ).otherwise(0)
        ).alias("missing_mean_temp"),
        F.sum(nan_cells * copies).alias("nan_values"),
        (F.sum(copies) - F.count(F.lit(1))).alias("exact_repeats"),
        F.sum(F.when(late, copies).otherwise(0)).alias("late_rows"),
        F.count(F.lit(1)).alias("_versions"),
    )
    counts = ["row_count", "bad_dates", "missing_mean_temp", "nan_values", "exact_repeats", "late_rows"]
    per_site = per_day.groupBy("location_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count_if(F.col("_d").isNotNull() & (F.col("_versions") > 1)).alias("corrected_days"),
    )
    listed = listed_site_ids(sites).withColumn("listed", F.lit(True))
    return (
        per_site.join(listed, "location_id", "left")
        .select(
            "location_id",
            F.col("row_count").cast("long"),
            F.col("bad_dates").cast("long"),
            F.col("missing_mean_temp").cast("long"),
            F.col("nan_values").cast("long"),
            F.col("exact_repeats").cast("long"),
            F.col("corrected_days").cast("long"),
            F.col("late_rows").cast("long"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )


def duplicate_observation_versions(obs: DataFrame) -> DataFrame:
    """Site-days delivered more than once: rows, distinct versions, first and last arrival, changed."""
    rows = distinct_rows(obs).withColumn("_d", feed_date(obs)).where(F.col("_d").isNotNull())
    content = F.struct("weather_code", *MEASURES)
    out = rows.groupBy("location_id", "_d").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return out.where(F.col("row_count") >= 2).select(
        "location_id",
        F.col("_d").alias("record_date"),
        F.col("row_count").cast("long"),
        F.col("distinct_versions").cast("long"),
        "first_arrival",
        "last_arrival",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"),
    )


def late_arrival_report(obs: DataFrame) -> DataFrame:
    """Per site and year: rows, rows arriving more than two days after their day, longest delay."""
    rows = typed_observations(obs, []).withColumn(
        "_delay", _delay_micros(F.col("ingested_at"), F.col("record_date"))
    )
    return rows.groupBy("location_id", "year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_delay") > LATE_AFTER_SECONDS * 1_000_000).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(86400 * 1_000_000)).cast("long").alias("max_delay_days"),
    )


def orphan_observation_sites(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Site ids used by observations but absent from the site list."""
    # Counted per site first, so the join sees one row per site and not the feed.
    per_site = obs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(feed_date(obs)).alias("first_date"),
        F.max(feed_date(obs)).alias("last_date"),
    )
    return per_site.join(listed_site_ids(sites), "location_id", "left_anti")


def _physical_checks() -> list[tuple[str, list[str], Column]]:
    c = F.col
    return [
        ("hours_range", ["precipitation_hours"], (c("precipitation_hours") < 0) | (c("precipitation_hours") > 24)),
        ("min_above_max", ["temperature_2m_min", "temperature_2m_max"], c("temperature_2m_min") > c("temperature_2m_max")),
        (
            "mean_outside",
            ["temperature_2m_mean", "temperature_2m_min", "temperature_2m_max"],
            (c("temperature_2m_mean") < c("temperature_2m_min")) | (c("temperature_2m_mean") > c("temperature_2m_max")),
        ),
        ("sunshine_above_daylight", ["sunshine_duration", "daylight_duration"], c("sunshine_duration") > c("daylight_duration")),
        ("negative_depth", ["precipitation_sum", "rain_sum"], (c("precipitation_sum") < 0) | (c("rain_sum") < 0)),
        ("rain_above_precipitation", ["rain_sum", "precipitation_sum"], c("rain_sum") > c("precipitation_sum")),
        ("gust_below_wind", ["wind_gusts_10m_max", "wind_speed_10m_max"], c("wind_gusts_10m_max") < c("wind_speed_10m_max")),
        (
            "direction_range",
            ["wind_direction_10m_dominant"],
            (c("wind_direction_10m_dominant") < 0) | (c("wind_direction_10m_dominant") >= 360),
        ),
    ]


def physical_consistency_violations(obs: DataFrame) -> DataFrame:
    """One row per feed row and failed physical check; checks with a missing input are skipped."""
    used = sorted({m for _, cols, _ in _physical_checks() for m in cols})
    rows = obs.select("location_id", "record_date", "ingested_at", *[nan_to_null(m).alias(m) for m in used])
    failed = []
    for name, inputs, broken in _physical_checks():
        present = F.lit(True)
        for m in inputs:
            present = present & F.col(m).isNotNull()
        failed.append(F.when(present & broken, F.lit(name)))
    names = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return rows.select(
        "location_id", "record_date", "ingested_at", F.explode(names).alias("failed_check")
    )


def site_year_completeness(obs: DataFrame) -> DataFrame:
    """Share of calendar days each site reported in each year of its active period."""
    typed = typed_observations(obs, [])
    periods = typed.groupBy("location_id").agg(
        F.min("record_date").alias("_first"), F.max("record_date").alias("_last")
    )
    years = periods.select(
        "location_id",
        "_first",
        "_last",
        F.explode(F.sequence(F.year("_first"), F.year("_last"))).alias("year"),
    )
    expected = years.select(
        "location_id",
        "year",
        (
            F.datediff(
                F.least(F.col("_last"), F.make_date("year", F.lit(12), F.lit(31))),
                F.greatest(F.col("_first"), F.make_date("year", F.lit(1), F.lit(1))),
            )
            + 1
        ).alias("expected_days"),
    )
    reported = typed.groupBy("location_id", "year").agg(
        F.count_distinct("record_date").alias("reported_days")
    )
    return expected.join(reported, ["location_id", "year"], "left").select(
        "location_id",
        F.col("year").cast("int"),
        F.col("expected_days").cast("int"),
        F.coalesce("reported_days", F.lit(0)).cast("int").alias("reported_days"),
        (F.coalesce("reported_days", F.lit(0)) / F.col("expected_days")).alias("completeness"),
    )


def landing_feed_reconciliation(landed: DataFrame, obs: DataFrame) -> DataFrame:
    """Whether the feed holds each landed observation: one row per site-day of ``landed``.

    ``landed`` has one row per site-day with ``file_name`` and ``line_no``.  Two observations
    agree if their weather code and all measures do, missing ones included.  ``status`` is
    'held' if the feed's latest row of the day agrees, 'overtaken' if only earlier ones do,
    'altered' if none does and 'missing' if the feed has no row of that day.
    """
    values = ["weather_code", *MEASURES]
    feed = typed_observations(obs).select("location_id", "record_date", "ingested_at", F.struct(*values).alias("_fed"))
    asked = landed.select("location_id", "record_date", "file_name", "line_no", F.struct(*values).alias("_landed"))
    same = F.lit(True)
    for name in values:
        same = same & F.col(f"_landed.{name}").eqNullSafe(F.col(f"_fed.{name}"))
    found = (
        asked.join(feed, ["location_id", "record_date"], "left")
        .groupBy("location_id", "record_date")
        .agg(
            F.max("ingested_at").alias("_latest"),
            F.max(F.when(same, F.col("ingested_at"))).alias("_agreed"),
            F.first("file_name").alias("file_name"),
            F.first("line_no").alias("line_no"),
        )
    )
    status = (
        F.when(F.col("_latest").isNull(), "missing")
        .when(F.col("_agreed").isNull(), "altered")
        .when(F.col("_agreed") == F.col("_latest"), "held")
        .otherwise("overtaken")
    )
    return found.select("location_id", "record_date", status.alias("status"), "file_name", "line_no")
