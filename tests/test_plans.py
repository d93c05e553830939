"""Physical plan checks: pushdown, no Python in the hot path, partial top-k, broadcast of small lookups."""

import os

import pytest

from climetrics import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "monthly_climate_summary",
        "seasonal_evapotranspiration",
        "wettest_days_per_district",
        "observation_quality_report",
        "ingest_landing_files",
        "max_7day_precipitation",
    ],
)
def test_reports_run_without_python_workers(spark, data_dir, name):
    plan = plan_of(getattr(reports, name)(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(reports.monthly_climate_summary(spark, data_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "daily_weather" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "temperature_2m_max" not in schema and "sunrise" not in schema


def test_site_lookup_is_broadcast_when_small(spark, data_dir):
    df = reports.monthly_climate_summary(spark, data_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_per_district_limits_before_the_shuffle(spark, data_dir):
    plan = reports.wettest_days_per_district(spark, data_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "name",
    ["seasonal_evapotranspiration", "district_month_dashboard_extract", "hot_month_share", "wettest_days_per_district"],
)
def test_site_join_sees_per_site_aggregates_not_rows(spark, data_dir, name):
    """With the site list too large to broadcast, facts are aggregated per site before the sort-merge join."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(reports, name)(spark, data_dir))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    join_at = plan.index("SortMergeJoin")
    fact_side = plan[join_at:]
    assert "daily_weather" in fact_side
    assert fact_side.index("HashAggregate") < fact_side.index("daily_weather")
