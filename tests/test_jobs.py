"""Jobs write what they promise and can be rerun."""

import csv
import glob
import os

import pytest

from climetrics import jobs, reports
from climetrics.sources import sinks
from climetrics.plans import reporting


def _data(data_root):
    d = os.path.join(data_root, "sf0.001")
    return d, f"{d}/daily_weather.parquet", f"{d}/weather_sites.parquet"


def test_monthly_summary_tsv_overwrites_on_rerun(spark, data_root, tmp_path):
    _, obs, sites = _data(data_root)
    out = str(tmp_path / "summary")
    jobs.monthly_climate_summary_job(spark, obs, sites, out)
    jobs.monthly_climate_summary_job(spark, obs, sites, out)
    back = spark.read.option("header", True).option("sep", "\t").csv(out)
    assert back.count() == reports.monthly_climate_summary(spark, _data(data_root)[0]).count()
    assert back.columns[:4] == ["location_id", "district", "year", "month"]


def test_report_lines_and_wettest_month_line(spark, data_root, tmp_path):
    d, obs, sites = _data(data_root)
    jobs.monthly_climate_report_job(spark, obs, sites, str(tmp_path / "lines"))
    lines = spark.read.text(str(tmp_path / "lines")).collect()
    assert len(lines) == reports.monthly_climate_summary(spark, d).count()
    key, value = lines[0].value.split("\t")
    assert len(key.split(",")) >= 3 and value.startswith("Total Precipitation=")
    jobs.wettest_month_job(spark, obs, str(tmp_path / "wettest"))
    (line,) = [r.value for r in spark.read.text(str(tmp_path / "wettest")).collect()]
    ym, total = line.split("\t")
    year, month = ym.split(",")
    assert len(year) == 4 and len(month) == 2 and float(total) > 0


def test_clean_job_partitions_by_year_and_quarantines(spark, data_root, tmp_path):
    d, obs, _ = _data(data_root)
    out, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    jobs.clean_observations_job(spark, obs, out, rejects)
    jobs.clean_observations_job(spark, obs, out, rejects)
    assert any(p.startswith("year=") for p in os.listdir(out))
    total = spark.read.parquet(obs).count()
    assert spark.read.parquet(out).count() + spark.read.parquet(rejects).count() == total


def test_ranking_reports_are_single_sorted_csv_files(spark, data_root, tmp_path):
    _, obs, sites = _data(data_root)
    jobs.ranking_reports_job(spark, obs, sites, str(tmp_path))
    files = glob.glob(str(tmp_path / "seasonal_evapotranspiration" / "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["district", "year", "season", "avg_evapotranspiration"]
    keys = [(r[0], int(r[1]), r[2]) for r in rows[1:]]
    assert keys == sorted(keys)


def test_dashboard_rewrites_only_present_years(spark, data_root, tmp_path):
    _, obs, sites = _data(data_root)
    out = str(tmp_path / "dash")
    jobs.dashboard_extract_job(spark, obs, sites, out)
    before = spark.read.parquet(out).count()
    one_year = str(tmp_path / "one_year")
    spark.read.parquet(obs).where("record_date LIKE '%/2015'").write.parquet(one_year)
    jobs.dashboard_extract_job(spark, one_year, sites, out)
    assert spark.read.parquet(out).count() == before


def test_ingest_rerun_adds_no_duplicates(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    paths = [str(tmp_path / n) for n in ("obs", "sites", "quarantine")]
    for _ in range(2):
        jobs.ingest_landing_job(spark, f"{d}/landing_lines.parquet", *paths)
    got = spark.read.parquet(paths[0])
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    assert got.count() == reports.ingest_landing_files(spark, d).count()


def test_catalog_rerun_replaces_sites(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = reports.register_weather_catalog(spark, d).count()
    second = reports.register_weather_catalog(spark, d).count()
    assert first == second == spark.read.parquet(f"{d}/daily_weather.parquet").count()
    assert spark.table("weather.sites").count() == spark.read.parquet(f"{d}/weather_sites.parquet").count()
    assert spark.table("weather.site_view").columns == ["location_id", "city_name"]


def test_vector_columns_are_dropped_before_csv(spark, tmp_path):
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)
    sinks.write_csv(vec, str(tmp_path / "out"), single_file=True)
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).columns == ["a", "b"]


def test_number_text_is_shortest_round_trip(spark):
    values = [277.0, 25.635483870967747, 0.1 + 0.2, 1e7, 12345678.9, 1.25e-4, 0.001, -0.5, 0.0]
    expected = ["277.0", "25.635483870967747", "0.30000000000000004", "1.0E7", "1.23456789E7", "1.25E-4", "0.001", "-0.5", "0.0"]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(reporting.number_text(df.x)).collect()]
    assert got == expected
    assert [float(t) for t in got] == values


def test_reports_read_the_clean_table_and_prune_years(spark, data_root, tmp_path):
    from climetrics.plans import climate

    d, obs, sites = _data(data_root)
    out, rejects = str(tmp_path / "clean"), str(tmp_path / "rejects")
    jobs.clean_observations_job(spark, obs, out, rejects)
    clean = spark.read.parquet(out)
    site_list = spark.read.parquet(sites)
    from_clean = climate.monthly_climate_summary(clean, site_list)
    from_raw = climate.monthly_climate_summary(spark.read.parquet(obs), site_list)
    key = ["location_id", "year", "month"]
    a = [tuple(r) for r in from_clean.orderBy(*key).collect()]
    b = [tuple(r) for r in from_raw.orderBy(*key).collect()]
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and abs(x[5] - y[5]) <= 1e-9 * abs(y[5])
    plan = from_clean._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "year#" in plan


def test_a_failed_site_load_leaves_the_old_table(spark, data_root):
    from pyspark.sql import functions as F

    from climetrics.sources import catalog
    from climetrics.sources.tables import read_sites

    folder = os.path.join(data_root, "sf0.001")
    observations, sites = os.path.join(folder, "daily_weather.parquet"), read_sites(spark, folder)
    catalog.register_weather_catalog(spark, observations, sites, "weather_loads")
    old = spark.table("weather_loads.sites").count()
    broken = sites.withColumn("city_name", F.when(F.col("location_id") >= 0, F.raise_error(F.lit("made-up failure"))).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        catalog.register_weather_catalog(spark, observations, broken, "weather_loads")
    assert spark.table("weather_loads.sites").count() == old > 5
    catalog.register_weather_catalog(spark, observations, sites.limit(5), "weather_loads")
    assert spark.table("weather_loads.sites").count() == spark.table("weather_loads.site_view").count() == 5


def test_csv_files_are_imported_with_inferred_types(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,name,depth,seen\n1,Alder,2.5,2020-01-02 03:04:05\n2,,3,\n")
    jobs.import_csv_job(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out"))
    assert dict(got.dtypes) == {"id": "int", "name": "string", "depth": "double", "seen": "timestamp"}
    assert [(r["id"], r["name"], r["depth"]) for r in got.orderBy("id").collect()] == [(1, "Alder", 2.5), (2, None, 3.0)]
