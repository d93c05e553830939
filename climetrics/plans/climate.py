"""Climate summaries per site and district.

Each function takes the raw feed ``obs`` (and the site list ``sites`` where a
district is needed) and returns a lazy DataFrame.  Dates are parsed once,
NaN measures count as missing, and only the measures a report reads are
carried, so column pruning reaches the Parquet scan.

District reports aggregate in two levels: first per site (and period), which
Spark combines map-side before any shuffle, then - after attaching each
site's district to those per-site rows - per district.  The join to the site
list therefore sees one row per site and period instead of one per
observation, which keeps it cheap even when the site list is too large to
broadcast.  Partial results are merged exactly: counts and sums add up,
maxima take the maximum, and means are rebuilt as sum / count (exact
decimal sums wherever a mean is rounded, ranked or compared).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetrics.functions.dates import season, feed_date, week_of_month
from climetrics.functions.measures import nan_to_null
from climetrics.functions.rounding import (
    EXACT_SUM,
    exact_above,
    exact_share_rounded,
    exact_sum,
    rounded_mean,
)
from climetrics.operators.cleaning import measure_columns, typed_observations
from climetrics.operators.districts import with_district
from climetrics.operators.ranking import rank_within, top_k, top_n_per_group
from climetrics.operators.versions import current_rows

REFERENCE_YEARS = (2010, 2019)
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _by_district(site_level: DataFrame, sites: DataFrame, keys: list[str], *merges: Column, how: str = "inner") -> DataFrame:
    """Attaches districts to per-site partial aggregates and merges them per district and ``keys``."""
    return with_district(site_level, sites, how=how).groupBy("district", *keys).agg(*merges)


def _sum(c: str) -> Column:
    return F.sum(c).alias(c)


def _exact_total(c: str) -> Column:
    """Merge of exact decimal partial sums (NULL when every part is NULL)."""
    return F.sum(c).cast(EXACT_SUM).alias(c)


def monthly_climate_summary(obs: DataFrame, sites: DataFrame, years=REFERENCE_YEARS) -> DataFrame:
    """Total precipitation hours and mean daily mean temperature per site and month.

    Years are inclusive; a row missing either measure is dropped before both
    aggregates, so the total and the mean cover the same rows.  Two sites of
    one district stay two rows.
    """
    first, last = years
    rows = (
        typed_observations(obs, ["temperature_2m_mean", "precipitation_hours"])
        .where(F.col("year").between(first, last))
        .dropna(subset=["temperature_2m_mean", "precipitation_hours"])
    )
    per_site = rows.groupBy("location_id", "year", "month").agg(
        F.sum("precipitation_hours").alias("total_precipitation_hours"),
        F.avg("temperature_2m_mean").alias("mean_temperature"),
    )
    return with_district(per_site, sites).select(
        "location_id", "district", "year", "month", "total_precipitation_hours", "mean_temperature"
    )


def current_monthly_climate_summary(obs: DataFrame, sites: DataFrame, years=REFERENCE_YEARS) -> DataFrame:
    """The monthly summary over current site-day rows, so re-sent days count once."""
    first, last = years
    typed = typed_observations(obs, ["temperature_2m_mean", "precipitation_hours"]).where(
        F.col("year").between(first, last)
    )
    current = current_rows(
        typed,
        tie_breakers=["temperature_2m_mean", "precipitation_hours"],
        payload=["year", "month"],
    ).dropna(subset=["temperature_2m_mean", "precipitation_hours"])
    per_site = current.groupBy("location_id", "year", "month").agg(
        F.count(F.lit(1)).alias("site_days"),
        F.sum("precipitation_hours").alias("total_precipitation_hours"),
        F.avg("temperature_2m_mean").alias("mean_temperature"),
    )
    return with_district(per_site, sites).select(
        "location_id",
        "district",
        "year",
        "month",
        "site_days",
        "total_precipitation_hours",
        "mean_temperature",
    )


def wettest_month(obs: DataFrame, measure: str = "precipitation_hours") -> DataFrame:
    """The one year-month with the largest positive total over all sites; earliest wins ties."""
    totals = (
        typed_observations(obs, [measure])
        .groupBy("year", "month")
        .agg(F.sum(measure).alias("total_precipitation_hours"))
        .where(F.col("total_precipitation_hours") > 0)
    )
    return totals.orderBy(F.desc("total_precipitation_hours"), "year", "month").limit(1)


def top_districts_by_max_temperature(obs: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """Districts with the highest mean daily maximum temperature, hottest first."""
    per_site = measure_columns(obs, ["temperature_2m_max"]).groupBy("location_id").agg(
        exact_sum("temperature_2m_max").alias("_sum"), F.count("temperature_2m_max").alias("_n")
    )
    means = (
        _by_district(per_site, sites, [], _exact_total("_sum"), _sum("_n"))
        .where(F.col("_n") > 0)
        .select("district", rounded_mean(F.col("_sum"), F.col("_n"), 2).alias("avg_max_temperature"))
    )
    ranked = top_k(means, [F.desc("avg_max_temperature"), F.asc("district")], k)
    return ranked.select(F.col("rank").cast("int"), "district", "avg_max_temperature")


def seasonal_evapotranspiration(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean daily ET0 per district, calendar year and growing season, 2 dp half up."""
    et0 = "et0_fao_evapotranspiration"
    per_site = (
        typed_observations(obs, [et0])
        .where(F.col(et0).isNotNull())
        .withColumn("season", season("month"))
        .groupBy("location_id", "year", "season")
        .agg(exact_sum(et0).alias("_sum"), F.count(et0).alias("_n"))
    )
    return _by_district(per_site, sites, ["year", "season"], _exact_total("_sum"), _sum("_n")).select(
        "district", "year", "season", rounded_mean(F.col("_sum"), F.col("_n"), 2).alias("avg_evapotranspiration")
    )


def high_radiation_share(obs: DataFrame, sites: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Percent of days with shortwave radiation strictly above a threshold, 1 dp half up.

    Every row is kept: unlisted sites group under a NULL district and
    unusable dates under a NULL year and month.
    """
    d = feed_date(obs)
    radiation = nan_to_null("shortwave_radiation_sum")
    per_site = (
        obs.select("location_id", F.year(d).alias("year"), F.month(d).alias("month"), radiation.alias("_r"))
        .groupBy("location_id", "year", "month")
        .agg(F.count_if(F.col("_r") > threshold).alias("_high"), F.count("_r").alias("_n"))
    )
    merged = _by_district(per_site, sites, ["year", "month"], _sum("_high"), _sum("_n"), how="left")
    return merged.select(
        "district", "year", "month", exact_share_rounded(F.col("_high"), F.col("_n"), 1).alias("pct_high_radiation")
    )


def _weekly_partials(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact sum, count and maximum of the daily maximum per ``keys``, year, month and week."""
    return (
        rows.withColumn("week_of_month", week_of_month("record_date"))
        .groupBy(*keys, "year", "month", "week_of_month")
        .agg(
            exact_sum("temperature_2m_max").alias("_sum"),
            F.count("temperature_2m_max").alias("_n"),
            F.max("temperature_2m_max").alias("weekly_max_temp"),
        )
    )


def _hottest_weeks(weekly: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Weekly maxima of each year's ``n`` hottest months, ranked on the exact monthly mean."""
    monthly = (
        weekly.groupBy(*keys, "year", "month")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .where(F.col("_n") > 0)
        .withColumn("_mean", F.col("_sum").cast(EXACT_SUM) / F.col("_n").cast("decimal(20,0)"))
    )
    hottest = top_n_per_group(monthly, [*keys, "year"], [F.desc("_mean"), F.asc("month")], n)
    return weekly.join(hottest.select(*keys, "year", "month"), [*keys, "year", "month"], "left_semi").select(
        *keys, "year", "month", "week_of_month", "weekly_max_temp"
    )


def hottest_months_weekly_max(obs: DataFrame, n: int = 3) -> DataFrame:
    """For each year's ``n`` hottest months (all sites pooled), the maximum of each week."""
    weekly = _weekly_partials(typed_observations(obs, ["temperature_2m_max"]), [])
    return _hottest_weeks(weekly, [], n)


def weekly_max_temperature_by_district(obs: DataFrame, sites: DataFrame, n: int = 3) -> DataFrame:
    """Per district, each year's ``n`` hottest months and the maximum of each of their weeks."""
    per_site = _weekly_partials(typed_observations(obs, ["temperature_2m_max"]), ["location_id"])
    weekly = _by_district(
        per_site,
        sites,
        ["year", "month", "week_of_month"],
        _exact_total("_sum"),
        _sum("_n"),
        F.max("weekly_max_temp").alias("weekly_max_temp"),
    )
    return _hottest_weeks(weekly, ["district"], n)


def _best_period_by_district(totals: DataFrame, period: str) -> DataFrame:
    best = top_n_per_group(
        totals, ["district"], [F.desc_nulls_last("total_precipitation_hours"), F.asc(period)], 1
    )
    return best.select("district", period, "total_precipitation_hours")


def _hours_by_district_and(obs: DataFrame, sites: DataFrame, period: str) -> DataFrame:
    rows = typed_observations(obs, ["precipitation_hours"]).withColumn("season", season("month"))
    per_site = rows.groupBy("location_id", period).agg(F.sum("precipitation_hours").alias("total_precipitation_hours"))
    return _by_district(per_site, sites, [period], _sum("total_precipitation_hours"))


def wettest_month_by_district(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district, the calendar month with the largest precipitation-hour total, years pooled."""
    return _best_period_by_district(_hours_by_district_and(obs, sites, "month"), "month")


def wettest_season_by_district(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district, the growing season with the larger precipitation-hour total; Apr-Aug wins ties."""
    return _best_period_by_district(_hours_by_district_and(obs, sites, "season"), "season")


def top_districts_by_precipitation(obs: DataFrame, sites: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the largest all-time precipitation-hour total."""
    per_site = measure_columns(obs, ["precipitation_hours"]).groupBy("location_id").agg(
        exact_sum("precipitation_hours").alias("_total")
    )
    totals = _by_district(per_site, sites, [], _exact_total("_total")).where(F.col("_total").isNotNull())
    ranked = top_k(totals, [F.desc("_total"), F.asc("district")], k)
    return ranked.select(
        F.col("rank").cast("int"),
        "district",
        F.col("_total").cast("double").alias("total_precipitation_hours"),
    )


def hot_month_share(obs: DataFrame, sites: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Per district, the percent of year-months whose exact mean temperature is above a threshold."""
    per_site = (
        typed_observations(obs, ["temperature_2m_mean"])
        .groupBy("location_id", "year", "month")
        .agg(exact_sum("temperature_2m_mean").alias("_sum"), F.count("temperature_2m_mean").alias("_n"))
    )
    months = (
        _by_district(per_site, sites, ["year", "month"], _exact_total("_sum"), _sum("_n"))
        .where(F.col("_n") > 0)
        .withColumn("_hot", exact_above(F.col("_sum"), F.col("_n"), threshold))
    )
    return (
        months.groupBy("district")
        .agg(F.count(F.lit(1)).cast("int").alias("months"), F.count_if("_hot").cast("int").alias("hot_months"))
        .withColumn("pct_hot_months", F.col("hot_months") * 100.0 / F.col("months"))
    )


def extreme_weather_days(
    obs: DataFrame, sites: DataFrame, precipitation_above: float, gust_above: float
) -> DataFrame:
    """Per district, site-days with precipitation depth and gusts both above their limits.

    Repeated rows of a site-day count once: site-days are reduced first,
    then counted per site and summed per district.
    """
    rows = typed_observations(obs, ["precipitation_sum", "wind_gusts_10m_max"])
    flag = F.coalesce(
        (F.col("precipitation_sum") > precipitation_above) & (F.col("wind_gusts_10m_max") > gust_above),
        F.lit(False),
    )
    site_days = rows.groupBy("location_id", "record_date").agg(F.max(flag).alias("_extreme"))
    per_site = site_days.groupBy("location_id").agg(F.count_if("_extreme").alias("extreme_days"))
    return _by_district(per_site, sites, [], _sum("extreme_days"))


def district_month_dashboard_extract(
    obs: DataFrame, sites: DataFrame, hot_above: float = 30.0, radiation_above: float = 15.0
) -> DataFrame:
    """One wide row per district and year-month for the dashboard; nothing rounded."""
    rows = typed_observations(
        obs, ["precipitation_hours", "precipitation_sum", "temperature_2m_mean", "shortwave_radiation_sum"]
    )
    rad = F.col("shortwave_radiation_sum")
    per_site = rows.groupBy("location_id", "year", "month").agg(
        F.count_distinct("record_date").alias("site_days"),
        F.sum("precipitation_hours").alias("total_precipitation_hours"),
        F.sum("precipitation_sum").alias("total_precipitation_mm"),
        F.sum("temperature_2m_mean").alias("_tsum"),
        exact_sum("temperature_2m_mean").alias("_texact"),
        F.count("temperature_2m_mean").alias("_tn"),
        F.count_if(rad > radiation_above).alias("_high"),
        F.count(rad).alias("_rn"),
    )
    out = _by_district(
        per_site,
        sites,
        ["year", "month"],
        _sum("site_days"),
        _sum("total_precipitation_hours"),
        _sum("total_precipitation_mm"),
        _sum("_tsum"),
        _exact_total("_texact"),
        _sum("_tn"),
        _sum("_high"),
        _sum("_rn"),
    )
    return out.select(
        "district",
        "year",
        "month",
        "site_days",
        "total_precipitation_hours",
        "total_precipitation_mm",
        (F.col("_tsum") / F.when(F.col("_tn") > 0, F.col("_tn"))).alias("mean_temperature"),
        F.when(F.col("_tn") > 0, exact_above(F.col("_texact"), F.col("_tn"), hot_above)).alias("hot"),
        F.when(F.col("_rn") > 0, F.col("_high") * 100.0 / F.col("_rn")).alias("pct_high_radiation"),
    )


def annual_climate_summary(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and year: precipitation totals, mean temperature and extremes."""
    rows = typed_observations(
        obs,
        ["precipitation_sum", "precipitation_hours", "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min"],
    )
    per_site = rows.groupBy("location_id", "year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("precipitation_sum").alias("total_precipitation_mm"),
        F.sum("precipitation_hours").alias("total_precipitation_hours"),
        F.sum("temperature_2m_mean").alias("_tsum"),
        F.count("temperature_2m_mean").alias("_tn"),
        F.max("temperature_2m_max").alias("max_temperature"),
        F.min("temperature_2m_min").alias("min_temperature"),
    )
    out = _by_district(
        per_site,
        sites,
        ["year"],
        _sum("row_count"),
        _sum("total_precipitation_mm"),
        _sum("total_precipitation_hours"),
        _sum("_tsum"),
        _sum("_tn"),
        F.max("max_temperature").alias("max_temperature"),
        F.min("min_temperature").alias("min_temperature"),
    )
    return out.select(
        "district",
        "year",
        "row_count",
        "total_precipitation_mm",
        "total_precipitation_hours",
        (F.col("_tsum") / F.when(F.col("_tn") > 0, F.col("_tn"))).alias("mean_temperature"),
        "max_temperature",
        "min_temperature",
    )


def _mean(sum_col: str, n_col: str) -> Column:
    return F.col(sum_col) / F.when(F.col(n_col) > 0, F.col(n_col))


def monthly_climatology(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and calendar month, long-run daily means, all years pooled."""
    measures = ["temperature_2m_mean", "precipitation_sum", "et0_fao_evapotranspiration"]
    per_site = (
        typed_observations(obs, measures)
        .groupBy("location_id", "month", "year")
        .agg(*[F.sum(m).alias(f"_s_{m}") for m in measures], *[F.count(m).alias(f"_n_{m}") for m in measures])
    )
    merged = _by_district(
        per_site,
        sites,
        ["month"],
        *[_sum(f"_s_{m}") for m in measures],
        *[_sum(f"_n_{m}") for m in measures],
        F.count_distinct("year").cast("int").alias("years"),
    )
    return merged.select(
        "district",
        "month",
        _mean("_s_temperature_2m_mean", "_n_temperature_2m_mean").alias("mean_temperature"),
        _mean("_s_precipitation_sum", "_n_precipitation_sum").alias("mean_precipitation_mm"),
        _mean("_s_et0_fao_evapotranspiration", "_n_et0_fao_evapotranspiration").alias("mean_et0"),
        "years",
    )


def _monthly_sums(obs: DataFrame, sites: DataFrame, measure: str) -> DataFrame:
    """Sum and count of a measure per district and year-month (months with a value)."""
    per_site = (
        typed_observations(obs, [measure])
        .groupBy("location_id", "year", "month")
        .agg(F.sum(measure).alias("_sum"), F.count(measure).alias("_n"))
    )
    return _by_district(per_site, sites, ["year", "month"], _sum("_sum"), _sum("_n")).where(F.col("_n") > 0)


def monthly_anomaly(
    obs: DataFrame, sites: DataFrame, measure: str, value: str, baseline_years=REFERENCE_YEARS
) -> DataFrame:
    """Monthly mean of a measure minus the district's row-weighted baseline for that calendar month."""
    first, last = baseline_years
    monthly = _monthly_sums(obs, sites, measure)
    baseline = (
        monthly.where(F.col("year").between(first, last))
        .groupBy("district", "month")
        .agg((F.sum("_sum") / F.sum("_n")).alias("baseline"))
    )
    return (
        monthly.join(baseline, ["district", "month"], "left")
        .withColumn(value, F.col("_sum") / F.col("_n"))
        .select(
            "district",
            "year",
            "month",
            value,
            "baseline",
            (F.col(value) - F.col("baseline")).alias("anomaly"),
        )
    )


def temperature_anomaly_by_month(
    obs: DataFrame, sites: DataFrame, baseline_years=REFERENCE_YEARS
) -> DataFrame:
    """Monthly mean temperature minus the district's row-weighted baseline for that month."""
    return monthly_anomaly(obs, sites, "temperature_2m_mean", "mean_temperature", baseline_years)


def evapotranspiration_anomaly_by_month(
    obs: DataFrame, sites: DataFrame, baseline_years=REFERENCE_YEARS
) -> DataFrame:
    """Monthly mean daily ET0 minus the district's row-weighted 2010-2019 baseline for that month.

    Positive values flag months when crops needed more water than usual.
    """
    return monthly_anomaly(obs, sites, "et0_fao_evapotranspiration", "mean_et0", baseline_years)


def rain_day_frequency(obs: DataFrame, sites: DataFrame, wet_from_mm: float = 1.0) -> DataFrame:
    """Per district and calendar month, the share of site-days with at least ``wet_from_mm`` of rain.

    A site-day counts once (its largest reported depth decides); days
    without a depth value are not counted.  ``rain_days / site_days``,
    years pooled.
    """
    site_days = (
        typed_observations(obs, ["precipitation_sum"])
        .groupBy("location_id", "record_date", "month")
        .agg(F.max("precipitation_sum").alias("_mm"))
        .where(F.col("_mm").isNotNull())
    )
    per_site = site_days.groupBy("location_id", "month").agg(
        F.count(F.lit(1)).alias("site_days"), F.count_if(F.col("_mm") >= wet_from_mm).alias("rain_days")
    )
    out = _by_district(per_site, sites, ["month"], _sum("site_days"), _sum("rain_days"))
    return out.withColumn("rain_day_share", F.col("rain_days") / F.col("site_days"))


def _annual_precipitation_mm(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Exact total precipitation depth per district and year, for years with a value."""
    per_site = (
        typed_observations(obs, ["precipitation_sum"])
        .groupBy("location_id", "year")
        .agg(exact_sum("precipitation_sum").alias("_total"))
    )
    return _by_district(per_site, sites, ["year"], _exact_total("_total")).where(F.col("_total").isNotNull())


def district_precipitation_rank_by_year(obs: DataFrame, sites: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the districts ranked 1..k by total precipitation depth; ties share a rank."""
    ranked = rank_within(_annual_precipitation_mm(obs, sites), ["year"], [F.desc("_total")])
    return ranked.where(F.col("rank") <= k).select(
        "year",
        "district",
        F.col("_total").cast("double").alias("total_precipitation_mm"),
        F.col("rank").cast("int"),
    )


def year_over_year_precipitation_change(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and year, total depth against the previous calendar year (gaps not bridged)."""
    totals = _annual_precipitation_mm(obs, sites).select("district", "year", F.col("_total").alias("total"))
    previous = totals.select("district", (F.col("year") + 1).alias("year"), F.col("total").alias("previous"))
    joined = totals.join(previous, ["district", "year"], "left")
    change = F.col("total") - F.col("previous")
    return joined.select(
        "district",
        "year",
        F.col("total").cast("double").alias("total_mm"),
        F.col("previous").cast("double").alias("previous_mm"),
        change.cast("double").alias("change_mm"),
        F.when(F.col("previous") != 0, change.cast("double") * 100.0 / F.col("previous").cast("double")).alias(
            "pct_change"
        ),
    )


def seasonal_precipitation_by_district_year(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district, year and season: depth and hour totals and distinct wet site-days."""
    rows = typed_observations(obs, ["precipitation_sum", "precipitation_hours"]).withColumn(
        "season", season("month")
    )
    wet = F.col("precipitation_hours") > 0
    per_site = rows.groupBy("location_id", "year", "season").agg(
        F.sum("precipitation_sum").alias("precipitation_mm"),
        F.sum("precipitation_hours").alias("precipitation_hours"),
        F.count_distinct(F.when(wet, F.col("record_date"))).alias("wet_site_days"),
    )
    return _by_district(
        per_site,
        sites,
        ["year", "season"],
        _sum("precipitation_mm"),
        _sum("precipitation_hours"),
        _sum("wet_site_days"),
    )


def precipitation_cube(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Precipitation by district, year and season with all subtotals; NULL stands for all values together."""
    rows = typed_observations(obs, ["precipitation_sum", "precipitation_hours"]).withColumn("season", season("month"))
    measures = ["precipitation_sum", "precipitation_hours"]
    per_site = rows.groupBy("location_id", "year", "season").agg(F.count(F.lit(1)).alias("row_count"), *[exact_sum(m).alias(m) for m in measures])
    # Few rows per site are left for the eight levels.
    return (
        with_district(per_site, sites)
        .cube("district", "year", "season")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("precipitation_sum").cast("double").alias("precipitation_mm"),
            F.sum("precipitation_hours").cast("double").alias("precipitation_hours"),
        )
        .where(F.col("row_count") > 0)
    )


def monthly_water_balance(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and year-month, precipitation depth minus ET0 over days reporting both."""
    per_site = (
        typed_observations(obs, ["precipitation_sum", "et0_fao_evapotranspiration"])
        .dropna(subset=["precipitation_sum", "et0_fao_evapotranspiration"])
        .groupBy("location_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("precipitation_sum").alias("precipitation_mm"),
            F.sum("et0_fao_evapotranspiration").alias("et0_mm"),
        )
    )
    out = _by_district(per_site, sites, ["year", "month"], _sum("row_count"), _sum("precipitation_mm"), _sum("et0_mm"))
    return out.withColumn("balance_mm", F.col("precipitation_mm") - F.col("et0_mm"))


def daily_temperature_range_by_month(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and year-month, mean and largest daily range (max minus min)."""
    per_site = (
        typed_observations(obs, ["temperature_2m_max", "temperature_2m_min"])
        .withColumn("_range", F.col("temperature_2m_max") - F.col("temperature_2m_min"))
        .where(F.col("_range").isNotNull())
        .groupBy("location_id", "year", "month")
        .agg(F.sum("_range").alias("_sum"), F.max("_range").alias("max_range"), F.count(F.lit(1)).alias("row_count"))
    )
    out = _by_district(
        per_site, sites, ["year", "month"], _sum("_sum"), F.max("max_range").alias("max_range"), _sum("row_count")
    )
    return out.select(
        "district", "year", "month", (F.col("_sum") / F.col("row_count")).alias("mean_range"), "max_range", "row_count"
    )


def wind_direction_sectors(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district, a wind rose over eight 45-degree sectors centred on N, NE, ..., NW."""
    direction = F.pmod(F.col("wind_direction_10m_dominant"), F.lit(360.0))
    index = F.pmod(F.floor((direction + 22.5) / 45), F.lit(8))
    names = F.array(*[F.lit(s) for s in SECTORS])
    per_site = (
        measure_columns(obs, ["wind_direction_10m_dominant", "wind_speed_10m_max"])
        .where(F.col("wind_direction_10m_dominant").isNotNull())
        .withColumn("sector", F.element_at(names, (index + 1).cast("int")))
        .groupBy("location_id", "sector")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("wind_speed_10m_max").alias("_sum"),
            F.count("wind_speed_10m_max").alias("_n"),
        )
    )
    out = _by_district(per_site, sites, ["sector"], _sum("row_count"), _sum("_sum"), _sum("_n"))
    return out.select("district", "sector", "row_count", _mean("_sum", "_n").alias("mean_wind_speed"))


def weather_code_frequency(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and year, rows per weather code and their share of the year's coded rows."""
    per_site = (
        typed_observations(obs, [])
        .where(F.col("weather_code").isNotNull())
        .groupBy("location_id", "year", "weather_code")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    counts = _by_district(per_site, sites, ["year", "weather_code"], _sum("row_count"))
    # The window runs over at most one row per weather code of a district-year.
    total = F.sum("row_count").over(Window.partitionBy("district", "year"))
    return counts.withColumn("share", F.col("row_count") / total)


def wettest_days_per_district(obs: DataFrame, sites: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` wettest site-days of each district by daily precipitation depth.

    Each site first keeps its own ``n`` wettest days (a per-site window over
    one row per day), so the district ranking sees ``n`` candidates per site.
    """
    order = [F.desc("precipitation_sum"), F.asc("record_date"), F.asc("location_id")]
    site_days = (
        typed_observations(obs, ["precipitation_sum"])
        .groupBy("location_id", "record_date")
        .agg(F.max("precipitation_sum").alias("precipitation_sum"))
        .where(F.col("precipitation_sum").isNotNull())
    )
    candidates = top_n_per_group(site_days, ["location_id"], order, n)
    top = top_n_per_group(with_district(candidates, sites), ["district"], order, n, position="position")
    return top.select(
        "district", F.col("position").cast("int"), "location_id", "record_date", "precipitation_sum"
    )


def record_high_temperature_by_site(obs: DataFrame) -> DataFrame:
    """Each site's record daily maximum, the first day it occurred and how many days reached it."""
    site_days = (
        typed_observations(obs, ["temperature_2m_max"])
        .groupBy("location_id", "record_date")
        .agg(F.max("temperature_2m_max").alias("day_max"))
        .where(F.col("day_max").isNotNull())
    )
    records = site_days.groupBy("location_id").agg(F.max("day_max").alias("record_max"))
    at_record = site_days.join(records, "location_id").where(F.col("day_max") == F.col("record_max"))
    return at_record.groupBy("location_id", "record_max").agg(
        F.min("record_date").alias("first_date"),
        F.count(F.lit(1)).alias("days_at_record"),
    )


def temperature_trend_by_district(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district, the least-squares slope of annual mean temperature against year."""
    per_site = (
        typed_observations(obs, ["temperature_2m_mean"])
        .groupBy("location_id", "year")
        .agg(F.sum("temperature_2m_mean").alias("_sum"), F.count("temperature_2m_mean").alias("_n"))
    )
    annual = (
        _by_district(per_site, sites, ["year"], _sum("_sum"), _sum("_n"))
        .where(F.col("_n") > 0)
        .withColumn("annual_mean", F.col("_sum") / F.col("_n"))
    )
    return (
        annual.groupBy("district")
        .agg(
            F.count(F.lit(1)).cast("int").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope("annual_mean", F.col("year").cast("double")).alias("slope_per_year"),
        )
        .where(F.col("years") >= 2)
    )


def et0_driver_correlations(obs: DataFrame, sites: DataFrame, month: int = 5) -> DataFrame:
    """Per district, Pearson correlation of one month's ET0 with each model feature.

    Each site first reduces its rows to centred moments (count, means, sums
    of squared deviations and co-deviations, minima and maxima); districts
    then merge those exactly with the parallel-variance rule (the district
    means are a second, small aggregate joined back), so the site list only
    ever meets one row per site.
    """
    features = ["precipitation_hours", "sunshine_duration", "wind_speed_10m_max"]
    target = "et0_fao_evapotranspiration"
    cols = [target, *features]
    rows = typed_observations(obs, cols).where(F.col("month") == month).dropna(subset=cols)
    per_site = rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[(F.var_pop(c) * F.count(F.lit(1))).alias(f"ss_{c}") for c in cols],
        *[(F.covar_pop(target, f) * F.count(F.lit(1))).alias(f"cp_{f}") for f in features],
        *[F.min(c).alias(f"lo_{c}") for c in cols],
        *[F.max(c).alias(f"hi_{c}") for c in cols],
    )
    sited = with_district(per_site, sites)
    means = sited.groupBy("district").agg(
        F.sum("n").alias("_n"),
        *[(F.sum(F.col(f"m_{c}") * F.col("n")) / F.sum("n")).alias(f"_m_{c}") for c in cols],
    )
    joined = sited.join(means, "district")

    def deviation(c: str) -> Column:
        return F.col(f"m_{c}") - F.col(f"_m_{c}")

    merged = joined.groupBy("district").agg(
        F.sum("n").alias("row_count"),
        *[(F.sum(F.col(f"ss_{c}") + F.col("n") * deviation(c) * deviation(c))).alias(f"ss_{c}") for c in cols],
        *[(F.sum(F.col(f"cp_{f}") + F.col("n") * deviation(target) * deviation(f))).alias(f"cp_{f}") for f in features],
        *[F.min(f"lo_{c}").alias(f"lo_{c}") for c in cols],
        *[F.max(f"hi_{c}").alias(f"hi_{c}") for c in cols],
    )

    def corr(f: str) -> Column:
        defined = (F.col("row_count") >= 2) & (F.col(f"lo_{f}") < F.col(f"hi_{f}")) & (
            F.col(f"lo_{target}") < F.col(f"hi_{target}")
        )
        value = F.col(f"cp_{f}") / F.sqrt(F.col(f"ss_{target}") * F.col(f"ss_{f}"))
        return F.when(defined, value)

    return merged.select(
        "district",
        "row_count",
        corr("precipitation_hours").alias("corr_precipitation_hours"),
        corr("sunshine_duration").alias("corr_sunshine_duration"),
        corr("wind_speed_10m_max").alias("corr_wind_speed"),
    )
