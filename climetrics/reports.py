"""Every report of the library as a function of (spark, data_dir).

``data_dir`` holds the weather tables as Parquet datasets
(``daily_weather.parquet``, ``weather_sites.parquet``, ``landing_lines.parquet``, ``landing_files.parquet``).
Each function reads what it needs with declared schemas and returns the
report as a lazy DataFrame; nothing is collected.  Parameters that the
reports leave to the caller (limits, thresholds) take the dashboard's
values here; the functions in ``climetrics.plans`` accept any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics import jobs as batch
from climetrics.operators import cleaning, districts
from climetrics.plans import approximate, climate, current, history, may_data, modeling, quality, rain_events, reporting, series, site_fits, soil_water
from climetrics.plans import sites as site_analyses
from climetrics.sources import catalog, landing
from climetrics.streaming import jobs, releases, silences, sources
from climetrics.session import work_dir
from climetrics.sources.tables import (
    LANDING_FILES_TABLE,
    LANDING_TABLE,
    OBSERVATIONS_TABLE,
    SITES_TABLE,
    read_landing_lines,
    read_landing_times,
    read_observations,
    read_sites,
    table_path,
)

# Limits of the dashboard's extreme-weather measure: heavy precipitation
# above 30 mm in a day together with gusts above 50 km/h.
EXTREME_PRECIPITATION_MM = 30.0
EXTREME_GUST_KMH = 50.0
# A hot day has a daily maximum above 32 degrees C.
HOT_DAY_THRESHOLD_C = 32.0
# Days after a month's end during which its rows still count as on time.
LATENESS_ALLOWANCE_DAYS = 7


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir)


def _sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sites(spark, data_dir)


# --- Cleaning and the site list -------------------------------------------------


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_observations(_obs(spark, data_dir))


def observation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.observation_rejects(_obs(spark, data_dir))


def site_district_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return districts.site_district_lookup(_sites(spark, data_dir))


def conflicting_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return districts.conflicting_site_names(_sites(spark, data_dir))


# --- Climate summaries ----------------------------------------------------------


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_climate_summary(_obs(spark, data_dir), _sites(spark, data_dir))


def current_monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.current_monthly_climate_summary(_obs(spark, data_dir), _sites(spark, data_dir))


def wettest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wettest_month(_obs(spark, data_dir))


def top_districts_by_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.top_districts_by_max_temperature(_obs(spark, data_dir), _sites(spark, data_dir))


def seasonal_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.seasonal_evapotranspiration(_obs(spark, data_dir), _sites(spark, data_dir))


def high_radiation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.high_radiation_share(_obs(spark, data_dir), _sites(spark, data_dir))


def hottest_months_weekly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.hottest_months_weekly_max(_obs(spark, data_dir))


def weekly_max_temperature_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.weekly_max_temperature_by_district(_obs(spark, data_dir), _sites(spark, data_dir))


def wettest_month_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wettest_month_by_district(_obs(spark, data_dir), _sites(spark, data_dir))


def wettest_season_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wettest_season_by_district(_obs(spark, data_dir), _sites(spark, data_dir))


def top_districts_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.top_districts_by_precipitation(_obs(spark, data_dir), _sites(spark, data_dir))


def hot_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.hot_month_share(_obs(spark, data_dir), _sites(spark, data_dir))


def extreme_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.extreme_weather_days(
        _obs(spark, data_dir),
        _sites(spark, data_dir),
        precipitation_above=EXTREME_PRECIPITATION_MM,
        gust_above=EXTREME_GUST_KMH,
    )


def district_month_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.district_month_dashboard_extract(_obs(spark, data_dir), _sites(spark, data_dir))


def annual_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.annual_climate_summary(_obs(spark, data_dir), _sites(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_climatology(_obs(spark, data_dir), _sites(spark, data_dir))


def temperature_anomaly_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_anomaly_by_month(_obs(spark, data_dir), _sites(spark, data_dir))


def evapotranspiration_anomaly_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.evapotranspiration_anomaly_by_month(_obs(spark, data_dir), _sites(spark, data_dir))


def rain_day_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.rain_day_frequency(_obs(spark, data_dir), _sites(spark, data_dir))


def district_precipitation_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.district_precipitation_rank_by_year(_obs(spark, data_dir), _sites(spark, data_dir))


def year_over_year_precipitation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.year_over_year_precipitation_change(_obs(spark, data_dir), _sites(spark, data_dir))


def seasonal_precipitation_by_district_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.seasonal_precipitation_by_district_year(_obs(spark, data_dir), _sites(spark, data_dir))


def precipitation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.precipitation_cube(_obs(spark, data_dir), _sites(spark, data_dir))


def monthly_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.monthly_water_balance(_obs(spark, data_dir), _sites(spark, data_dir))


def daily_temperature_range_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.daily_temperature_range_by_month(_obs(spark, data_dir), _sites(spark, data_dir))


def wind_direction_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wind_direction_sectors(_obs(spark, data_dir), _sites(spark, data_dir))


def weather_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.weather_code_frequency(_obs(spark, data_dir), _sites(spark, data_dir))


def wettest_days_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.wettest_days_per_district(_obs(spark, data_dir), _sites(spark, data_dir))


def record_high_temperature_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.record_high_temperature_by_site(_obs(spark, data_dir))


def temperature_trend_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_trend_by_district(_obs(spark, data_dir), _sites(spark, data_dir))


def et0_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.et0_driver_correlations(_obs(spark, data_dir), _sites(spark, data_dir))


# --- Daily series -----------------------------------------------------------------


def max_7day_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.max_7day_precipitation(_obs(spark, data_dir))


def rainy_season_onset_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rainy_season_onset(read_observations(spark, data_dir), read_sites(spark, data_dir))


def soil_water_by_site_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return soil_water.soil_water_by_site_season(_obs(spark, data_dir))


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.longest_dry_spell(_obs(spark, data_dir))


def longest_wet_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.longest_wet_spell(_obs(spark, data_dir))


def hot_day_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hot_day_spells(_obs(spark, data_dir), threshold=HOT_DAY_THRESHOLD_C)


def drought_periods_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.drought_periods(_obs(spark, data_dir), _sites(spark, data_dir))


def gap_filled_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_analyses.gap_filled_precipitation(_obs(spark, data_dir), _sites(spark, data_dir))


def site_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_analyses.site_climate_zones(_obs(spark, data_dir))


def extreme_rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_fits.extreme_rain_return_levels(_obs(spark, data_dir))


def seasonal_cycle_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_fits.seasonal_cycle_by_site(_obs(spark, data_dir))


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_fits.temperature_change_points(_obs(spark, data_dir))


def storm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_events.storm_events(_obs(spark, data_dir), _sites(spark, data_dir))


def districts_wet_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_events.districts_wet_together(_obs(spark, data_dir), _sites(spark, data_dir))


# --- The summary's history ------------------------------------------------------------


def monthly_summary_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_summary_history(_obs(spark, data_dir), _sites(spark, data_dir))


def monthly_summary_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_summary_increments(_obs(spark, data_dir), _sites(spark, data_dir))


# --- Feed quality -----------------------------------------------------------------


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_quality_report(_obs(spark, data_dir), _sites(spark, data_dir))


def duplicate_observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_observation_versions(_obs(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(_obs(spark, data_dir))


def orphan_observation_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_observation_sites(_obs(spark, data_dir), _sites(spark, data_dir))


def physical_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.physical_consistency_violations(_obs(spark, data_dir))


def site_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.site_year_completeness(_obs(spark, data_dir))


# --- Current observations ---------------------------------------------------------


def current_observations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the whole feed as one load into a fresh current table and reads it back."""
    table_dir = work_dir(spark, "current_observations")
    current.merge_load(spark, table_dir, _obs(spark, data_dir), load_id=data_dir)
    return current.read_current_table(spark, table_dir)


# --- Approximate summaries ----------------------------------------------------------


def approximate_et0_quartiles_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approximate_et0_quartiles_by_district(_obs(spark, data_dir), _sites(spark, data_dir))


def approximate_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approximate_reporting_sites(_obs(spark, data_dir), _sites(spark, data_dir))


def approximate_precipitation_p95_by_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approximate_precipitation_p95_by_district_month(
        _obs(spark, data_dir), _sites(spark, data_dir)
    )


# --- May model data -----------------------------------------------------------------


def _may(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.may_rows(_obs(spark, data_dir), _sites(spark, data_dir))


def may_et0_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.may_et0_range(_may(spark, data_dir))


def may_low_et0_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.low_et0_threshold(_may(spark, data_dir), exact=True)


def may_low_et0_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.low_et0_threshold(_may(spark, data_dir), exact=False)


def may_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.may_row_counts(_may(spark, data_dir))


def low_et0_training_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.low_et0_training_weights(_may(spark, data_dir))


def may_feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.may_feature_standardization(_may(spark, data_dir))


def may_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return may_data.may_train_test_split(_may(spark, data_dir))


# --- Landing files and the catalog -------------------------------------------------


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_landing_files(read_landing_lines(spark, data_dir))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_rejects(read_landing_lines(spark, data_dir))


def landing_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = landing.weather_rows(landing.checked_lines(read_landing_lines(spark, data_dir)))
    landed = jobs.last_landed(rows.join(read_landing_times(spark, data_dir), "file_name"))
    return quality.landing_feed_reconciliation(landed, _obs(spark, data_dir))


def ingest_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_site_files(read_landing_lines(spark, data_dir))


def inferred_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.inferred_landing_schema(read_landing_lines(spark, data_dir))


def register_weather_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.register_weather_catalog(
        spark, table_path(data_dir, OBSERVATIONS_TABLE), _sites(spark, data_dir)
    )


def delimited_weather_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.delimited_reports_job(
        spark,
        table_path(data_dir, OBSERVATIONS_TABLE),
        table_path(data_dir, SITES_TABLE),
        work_dir(spark, "delimited_weather_catalog"),
    )


def landing_folder_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "landing_folder_climate_report")
    batch.landing_climate_report_job(
        spark, table_path(data_dir, LANDING_TABLE), f"{root}/report", f"{root}/quarantine", fmt="parquet"
    )
    return batch.read_climate_report(spark, f"{root}/report")


def monthly_climate_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.monthly_climate_report_lines(monthly_climate_summary(spark, data_dir))


# --- Models of May evapotranspiration --------------------------------------------


def _model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_rows(_may(spark, data_dir))


def low_et0_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = modeling.trained_models(_model_rows(spark, data_dir), with_cv=True)
    board = trained.leaderboard(spark)
    trained.release()
    return board


def et0_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = modeling.trained_models(_model_rows(spark, data_dir), with_cv=True)
    report = modeling.tuning_report(spark, trained)
    trained.release()
    return report


# The reports below return lazy results over the training rows; releasing
# the cached copy leaves them to read those rows from the checkpoint folder.


def may_et0_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _model_rows(spark, data_dir)
    trained = modeling.trained_models(rows, with_cv=False)
    trained.release()
    return modeling.score(trained.best, trained.rows)


def predicted_low_et0_days(spark: SparkSession, data_dir: str) -> DataFrame:
    may = _may(spark, data_dir)
    rows = modeling.model_rows(may)
    trained = modeling.trained_models(rows, with_cv=False)
    trained.release()
    return modeling.predicted_low_days(modeling.score(trained.best, trained.rows), may_data.threshold_value(may))


def low_et0_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    may = _may(spark, data_dir)
    rows = modeling.model_rows(may)
    trained = modeling.trained_models(rows, with_cv=False)
    trained.release()
    scored = modeling.score(trained.best, trained.rows)
    return modeling.feature_profile(scored.where(F.col("prediction") < may_data.threshold_value(may)))


def low_et0_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    may = _may(spark, data_dir)
    rows = modeling.model_rows(may)
    trained = modeling.trained_models(rows, with_cv=False)
    trained.release()
    scored_test = modeling.score(trained.best, trained.rows.where(F.col("side") == "test"))
    return modeling.low_event_report(scored_test, may_data.threshold_value(may))


def et0_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.feature_importances(spark, _model_rows(spark, data_dir))


def weighted_linear_et0_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.weighted_linear_coefficients(spark, _may(spark, data_dir))


def random_forest_et0_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.single_model_report(spark, _model_rows(spark, data_dir), "random_forest")


def boosted_trees_et0_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.single_model_report(spark, _model_rows(spark, data_dir), "boosted_trees")


def et0_model_backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.backtest_by_year(_may(spark, data_dir))


# --- Streaming jobs, run to completion over the feed ---------------------------------
#
# Each report streams the table's files through its job with an
# available-now trigger into fresh folders under the checkpoint folder, and
# returns the job's output table once every row has arrived.


def _observation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.observation_stream(spark, sources.table_pattern(data_dir, OBSERVATIONS_TABLE))


def streaming_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_current_observations")
    query = jobs.start_current_observations(_observation_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    sources.run_available(query)
    return current.read_current_table(spark, f"{root}/table")


def streaming_monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_monthly_climate_summary")
    query = jobs.start_monthly_climate_summary(
        _observation_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint"
    )
    sources.run_available(query)
    return jobs.read_monthly_climate_summary(spark, f"{root}/table")


def streaming_monthly_totals_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_monthly_totals_with_lateness")
    query = jobs.start_monthly_totals_with_lateness(
        _observation_stream(spark, data_dir),
        LATENESS_ALLOWANCE_DAYS,
        f"{root}/table",
        f"{root}/emitted",
        f"{root}/checkpoint",
    )
    sources.run_available(query)
    return jobs.read_monthly_totals_with_lateness(spark, f"{root}/table")


def streaming_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_landing_ingest")
    stream = sources.landing_line_stream(spark, sources.table_pattern(data_dir, LANDING_TABLE))
    query = jobs.start_landing_ingest(stream, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    sources.run_available(query)
    return spark.read.parquet(f"{root}/table").select(
        "file_name",
        "line_no",
        "location_id",
        "record_date",
        "precipitation_hours",
        "temperature_2m_mean",
        "et0_fao_evapotranspiration",
    )


def streaming_landing_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_landing_current_observations")
    stream = sources.landing_line_stream(spark, sources.table_pattern(data_dir, LANDING_TABLE))
    query = jobs.start_landing_current_observations(
        stream, read_landing_times(spark, data_dir), f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint"
    )
    sources.run_available(query)
    return jobs.read_landing_current_observations(spark, f"{root}/table")


def streaming_extreme_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming_extreme_weather_alerts")
    query = jobs.start_extreme_weather_alerts(
        _observation_stream(spark, data_dir),
        EXTREME_PRECIPITATION_MM,
        EXTREME_GUST_KMH,
        f"{root}/table",
        f"{root}/checkpoint",
    )
    sources.run_available(query)
    return jobs.read_alerts(spark, f"{root}/table")


def silent_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "silent_site_alerts")
    query = silences.start_silent_site_alerts(
        _observation_stream(spark, data_dir), f"{root}/table", f"{root}/alerts", f"{root}/checkpoint"
    )
    sources.run_available(query)
    return silences.read_silences(spark, f"{root}/table")


def landed_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "landed_lines_stream")
    lines = sources.landing_line_stream(spark, sources.table_pattern(data_dir, LANDING_TABLE))
    notices = sources.landing_notice_stream(spark, sources.table_pattern(data_dir, LANDING_FILES_TABLE))
    sources.run_available(releases.start_landed_lines(lines, notices, f"{root}/tables", f"{root}/checkpoint"))
    return releases.read_landed_lines(spark, f"{root}/tables")
