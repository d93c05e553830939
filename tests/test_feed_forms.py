"""The same table in other forms: part files, CSV, typed rows and partial loads give the same answers."""

import datetime as dt
import glob
import os

import pytest
from helpers import obs_row, observations, sites, ts
from pyspark.sql import functions as F

from climetrics import jobs, reports, schemas
from climetrics.operators.cleaning import clean_observations, observation_rejects
from climetrics.plans import climate, current, quality, series
from climetrics.sources import landing
from helpers import lines


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The smallest tables with each table a folder of part files, in no order of arrival."""
    out = tmp_path_factory.mktemp("parts")
    source = os.path.join(data_root, "sf0.001")
    for name in ("daily_weather", "landing_lines", "weather_sites"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(5, F.xxhash64(*table.columns)).write.parquet(f"{out}/{name}.parquet")
    return source, str(out)


@pytest.mark.parametrize(
    "name",
    [
        "streaming_current_observations",
        "streaming_monthly_climate_summary",
        "streaming_monthly_totals_with_lateness",
        "streaming_landing_ingest",
        "streaming_extreme_weather_alerts",
    ],
)
def test_streams_read_all_part_files(spark, folders, name):
    single, parts = (getattr(reports, name)(spark, folder) for folder in folders)
    assert single.count() == parts.count() > 0
    keys = [c for c, kind in single.dtypes if kind not in ("double", "map<string,int>")]
    assert single.select(*keys).exceptAll(parts.select(*keys)).isEmpty()


def test_csv_and_parquet_give_the_same_summary(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    obs = spark.read.parquet(f"{source}/daily_weather.parquet")
    obs.select([f.name for f in schemas.OBSERVATIONS_CSV.fields]).write.option("header", True).csv(str(tmp_path / "obs"))
    spark.read.parquet(f"{source}/weather_sites.parquet").write.option("header", True).csv(str(tmp_path / "sites"))
    jobs.monthly_climate_summary_job(spark, str(tmp_path / "obs"), str(tmp_path / "sites"), str(tmp_path / "a"), fmt="csv")
    jobs.monthly_climate_summary_job(spark, f"{source}/daily_weather.parquet", f"{source}/weather_sites.parquet", str(tmp_path / "b"))
    a, b = (spark.read.text(str(tmp_path / x)) for x in "ab")
    assert a.count() == b.count() > 1
    assert a.exceptAll(b).isEmpty()


def test_typed_feed_gives_the_same_reports(spark):
    rows = [obs_row(k % 3, f"{k}/3/2015", shortwave_radiation_sum=10.0 + k) for k in range(1, 20)]
    raw, places = observations(spark, rows), sites(spark, [(1, "A"), (2, "B")])
    typed = clean_observations(raw)
    for report in (climate.high_radiation_share, quality.orphan_observation_sites):
        assert sorted(map(tuple, report(raw, places).collect()), key=str) == sorted(map(tuple, report(typed, places).collect()), key=str)


def test_only_one_line_end_is_dropped(spark):
    assert [r["reason"] for r in observation_rejects(observations(spark, [obs_row(1, "7/3/2015\n")])).collect()] == ["bad_format"]
    parsed = landing.parsed_lines(lines(spark, {"a.csv": ["1,x\r\r", "2,y\r"]})).orderBy("line_no").collect()
    assert [r["text"] for r in parsed] == ["1,x\r", "2,y"]


def test_one_month_leaves_the_rest_of_the_dashboard_year(spark, tmp_path):
    rows = [obs_row(1, f"5/{m}/2015", precipitation_sum=1.0, temperature_2m_mean=20.0) for m in range(1, 7)]
    out = str(tmp_path / "out")
    sites(spark, [(1, "A")]).write.parquet(str(tmp_path / "sites"))
    observations(spark, rows).write.parquet(str(tmp_path / "all"))
    observations(spark, rows[2:3]).write.parquet(str(tmp_path / "march"))
    for part in ("all", "march"):
        jobs.dashboard_extract_job(spark, str(tmp_path / part), str(tmp_path / "sites"), out)
    assert sorted(r["month"] for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5, 6]


def test_upsert_writes_few_files_per_month(spark, tmp_path):
    rows = [obs_row(s, f"{d}/{m}/2015", temperature_2m_mean=1.0) for s in range(20) for d in range(1, 28) for m in (1, 2)]
    current.merge_load(spark, str(tmp_path), observations(spark, rows), "one")
    for month in (1, 2):
        assert len(glob.glob(f"{tmp_path}/year=2015/month={month}/*.parquet")) <= 2


def test_rainy_season_onset(spark):
    def day(site, date, mm, hour=12):
        return obs_row(site, date, ts("2024-07-01", hour), precipitation_sum=mm)

    rows = [day(1, "1/4/2015", 0.0), day(1, "10/5/2015", 60.0), day(2, "10/5/2015", 20.0), day(1, "16/5/2015", 35.0)]
    rows += [day(1, "20/2/2015", 200.0), day(1, "1/9/2015", 500.0)]
    rows += [day(1, "3/4/2016", 100.0, 1), day(1, "3/4/2016", 5.0, 9), day(1, "2/6/2017", 300.0)]
    found = series.rainy_season_onset(observations(spark, rows), sites(spark, [(1, "A"), (2, "A")])).orderBy("year").collect()
    assert [tuple(r) for r in found] == [("a", 2015, dt.date(2015, 5, 10), 75.0), ("a", 2016, None, None)]
