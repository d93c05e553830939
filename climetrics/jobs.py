"""Batch jobs: read inputs, compute a report and write it.

Each job takes its input and output locations as arguments and overwrites
its outputs, so rerunning it replaces rather than appends (incremental jobs
say otherwise).  ``python -m climetrics <job> ...`` runs them from the
command line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics import schemas
from climetrics.operators import cleaning
from climetrics.plans import climate, modeling, reporting
from climetrics.plans.may_data import may_rows, threshold_value
from climetrics.sources import catalog, landing, sinks
from climetrics.sources.tables import read_csv, read_observations_csv, read_sites_csv
from climetrics.streaming.tables import append_new, upsert_rows


def read_inputs(spark: SparkSession, observations: str, sites: str, fmt: str = "parquet"):
    """Observation and site files read with their declared schemas (Parquet or CSV with a header)."""
    if fmt == "csv":
        return read_observations_csv(spark, observations), read_sites_csv(spark, sites)
    return (
        spark.read.schema(schemas.OBSERVATIONS).parquet(observations),
        spark.read.schema(schemas.SITES).parquet(sites),
    )


def _single_sorted(df: DataFrame, *order: str) -> DataFrame:
    """One partition, sorted: for small reports written as a single file."""
    return df.repartition(1).sortWithinPartitions(*order)


def monthly_climate_summary_job(spark, observations: str, sites: str, output: str, fmt: str = "parquet") -> None:
    """Writes the 2010-2019 monthly climate summary as a tab-separated text report with a header."""
    obs, site_list = read_inputs(spark, observations, sites, fmt)
    summary = climate.monthly_climate_summary(obs, site_list)
    summary.write.mode("overwrite").option("header", True).option("sep", "\t").csv(output)


def monthly_climate_report_job(spark, observations: str, sites: str, output: str, fmt: str = "parquet") -> None:
    """Writes the monthly summary as the project's text report lines, one file."""
    obs, site_list = read_inputs(spark, observations, sites, fmt)
    lines = reporting.monthly_climate_report_lines(climate.monthly_climate_summary(obs, site_list))
    sinks.write_text_lines(lines, output)


def wettest_month_job(spark, observations: str, output: str, fmt: str = "parquet") -> None:
    """Writes the wettest year-month as one ``year,MM<TAB>total`` line (no line when nothing is wet)."""
    if fmt == "csv":
        obs = read_observations_csv(spark, observations)
    else:
        obs = spark.read.schema(schemas.OBSERVATIONS).parquet(observations)
    sinks.write_text_lines(reporting.wettest_month_line(climate.wettest_month(obs)), output)


def clean_observations_job(spark, observations: str, output: str, rejects: str) -> None:
    """Writes the typed feed partitioned by year and quarantines rows with unusable dates."""
    obs = spark.read.schema(schemas.OBSERVATIONS).parquet(observations)
    sinks.write_partitioned(
        cleaning.clean_observations(obs), output, "year"
    )
    cleaning.observation_rejects(obs).write.mode("overwrite").parquet(rejects)


def ranking_reports_job(spark, observations: str, sites: str, output_dir: str) -> None:
    """Writes the district rankings and seasonal reports as CSV files with headers."""
    obs, site_list = read_inputs(spark, observations, sites)
    sinks.write_csv(
        _single_sorted(climate.top_districts_by_max_temperature(obs, site_list), "rank"),
        f"{output_dir}/top_districts_by_max_temperature",
        single_file=True,
    )
    sinks.write_csv(
        _single_sorted(climate.seasonal_evapotranspiration(obs, site_list), "district", "year", "season"),
        f"{output_dir}/seasonal_evapotranspiration",
        single_file=True,
    )
    sinks.write_csv(
        _single_sorted(climate.high_radiation_share(obs, site_list), "district", "year", "month"),
        f"{output_dir}/high_radiation_share",
        single_file=True,
    )
    sinks.write_csv(
        _single_sorted(climate.hottest_months_weekly_max(obs), "year", "month", "week_of_month"),
        f"{output_dir}/hottest_months_weekly_max",
        single_file=True,
    )


def dashboard_extract_job(spark, observations: str, sites: str, output: str) -> None:
    """Writes the dashboard extract partitioned by year, rewriting only the years in the input.

    An input may hold some months of a year: the year's other months stay as they
    are.  A month that is in the input must be there in full.
    """
    obs, site_list = read_inputs(spark, observations, sites)
    extract = climate.district_month_dashboard_extract(obs, site_list)
    upsert_rows(spark, output, extract, ["district", "year", "month"], partition_by="year")


def ingest_landing_job(spark, landing_lines: str, observations_out: str, sites_out: str, quarantine_out: str) -> None:
    """Parses landing lines; appends accepted rows and rejects that are not there yet.

    Rerunning on the same files adds no duplicate rows: rows are keyed by
    (file_name, line_no).
    """
    lines = spark.read.schema(schemas.LANDING_LINES).parquet(landing_lines).dropDuplicates(["file_name", "line_no"])
    checked = landing.checked_lines(lines).persist()
    try:
        weather = landing.weather_rows(checked).withColumn("year", F.year("record_date"))
        append_new(spark, observations_out, weather, ["file_name", "line_no"], partition_by="year")
        site_rows = landing.site_rows(checked).withColumn("kind", F.lit("site"))
        append_new(spark, sites_out, site_rows, ["file_name", "line_no"], partition_by="kind")
        rejects = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason")
        append_new(spark, quarantine_out, rejects, ["file_name", "line_no"], partition_by="kind")
    finally:
        checked.unpersist()


def import_csv_job(spark, csv_path: str, output: str) -> None:
    """Turns CSV files of any layout into Parquet, with column types inferred from their values."""
    read_csv(spark, csv_path).write.mode("overwrite").parquet(output)


def landing_climate_report_job(
    spark, landing_path: str, output: str, quarantine: str, fmt: str = "text", years: tuple[int, int] = (0, 9999)
) -> None:
    """Goes from raw weather and site files to the monthly climate report per site.

    ``landing_path`` is a folder of text files, or with ``fmt="parquet"`` a table of their
    lines.  The report is tab-separated text with a header; rejected lines go to
    ``quarantine`` with the reason.  Both are overwritten.  ``years`` are inclusive.
    """
    if fmt == "parquet":
        lines = spark.read.schema(schemas.LANDING_LINES).parquet(landing_path)
    else:
        lines = landing.read_landing_files(spark, landing_path)
    checked = landing.checked_lines(lines).persist()
    try:
        summary = climate.monthly_climate_summary(landing.weather_rows(checked), landing.site_rows(checked), years)
        summary.write.mode("overwrite").options(**catalog.DELIMITED, sep="\t").csv(output)
        rejects = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason")
        rejects.write.mode("overwrite").parquet(quarantine)
    finally:
        checked.unpersist()


def read_climate_report(spark, path: str) -> DataFrame:
    """The report that ``landing_climate_report_job`` wrote."""
    columns = (
        "location_id bigint, district string, year int, month int, total_precipitation_hours double, mean_temperature double"
    )
    return spark.read.schema(columns).options(**catalog.DELIMITED, sep="\t").csv(path)


def delimited_reports_job(spark, observations: str, sites: str, folder: str) -> DataFrame:
    """Stages both tables as delimited files, registers them and runs two reports on them.

    The monthly summary and the wettest month are written beside the staged files.
    Returns the registered observation table.
    """
    obs = catalog.register_delimited_catalog(spark, *read_inputs(spark, observations, sites), folder)
    site_table = spark.table("`weather_files`.sites")
    sinks.write_csv(climate.monthly_climate_summary(obs, site_table), f"{folder}/monthly_climate_summary")
    sinks.write_csv(climate.wettest_month(obs), f"{folder}/wettest_month", single_file=True)
    return obs


def low_et0_prediction_job(spark, observations: str, sites: str, output_dir: str) -> modeling.TrainedModels:
    """Trains and compares the three models, then writes the model, metrics and predictions.

    Outputs under ``output_dir``: ``best_model`` (the chosen pipeline,
    overwritten), ``model_evaluation`` (metrics CSV), ``all_may_predictions``
    (CSV without vector columns), ``predicted_low_days`` and the three
    one-row feature profiles ``min_low_et_features``, ``max_low_et_features``
    and ``mean_low_et_features``.
    """
    obs, site_list = read_inputs(spark, observations, sites)
    may = may_rows(obs, site_list)
    rows = modeling.model_rows(may)
    trained = modeling.TrainedModels(rows, with_cv=True)
    trained.best.write().overwrite().save(f"{output_dir}/best_model")
    sinks.write_csv(trained.leaderboard(spark), f"{output_dir}/model_evaluation", single_file=True)
    scored = modeling.score(trained.best, rows)
    sinks.write_csv(scored, f"{output_dir}/all_may_predictions")
    threshold = threshold_value(may)
    sinks.write_csv(modeling.predicted_low_days(scored, threshold), f"{output_dir}/predicted_low_days")
    profile = modeling.feature_profile(scored.where(F.col("prediction") < threshold))
    for stat, name in (("min", "min"), ("max", "max"), ("avg", "mean")):
        cols = [c for c in profile.columns if c.startswith(f"{stat}_")]
        sinks.write_csv(profile.select(*cols), f"{output_dir}/{name}_low_et_features", single_file=True)
    return trained
