"""Reports from raw landing files and from delimited tables.

The landing lines are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from climetrics import jobs, schemas
from climetrics.plans import climate
from climetrics.sources import catalog
from climetrics.sources.tables import read_observations, read_sites
from climetrics.streaming import jobs as streams
from climetrics.streaming import sources
from helpers import lines, observations, obs_row, sites, ts

WEATHER_HEADER = ",".join(schemas.WEATHER_FILE_COLUMNS)
SITE_HEADER = ",".join(schemas.SITE_FILE_COLUMNS)


def weather_line(site, date, mean="20.5", hours="2"):
    fields = dict.fromkeys(schemas.WEATHER_FILE_COLUMNS, "")
    fields.update(location_id=str(site), record_date=date, temperature_2m_mean=mean, precipitation_hours=hours)
    return ",".join(fields.values())


def test_folder_of_landing_files_to_report(spark, tmp_path):
    folder = tmp_path / "landing"
    (folder / "2015").mkdir(parents=True)
    (folder / "2015" / "a.csv").write_bytes(
        "\r\n".join([WEATHER_HEADER, weather_line(1, "1/3/2015"), weather_line(1, "1/3/2015"), weather_line(2, "1/3/2015")]).encode()
    )
    (folder / "b.csv").write_text("\n".join([weather_line(1, "2/3/2015", mean=""), weather_line(1, "31/2/2015"), WEATHER_HEADER, weather_line(1, "5/4/2016")]))
    (folder / "location_list.csv").write_text("\n".join([SITE_HEADER, '1,7,80,5,19800,Asia/Colombo,0530,"Birch, Upper "', "1,7,80,5,19800,Asia/Colombo,0530,Cedar"]))
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "quarantine")
    for _ in range(2):
        jobs.landing_climate_report_job(spark, str(folder), out, quarantine)
        got = sorted(map(tuple, jobs.read_climate_report(spark, out).collect()))
        assert got == [(1, "birch, upper", 2015, 3, 4.0, 20.5), (1, "birch, upper", 2016, 4, 2.0, 20.5)]
        assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["bad_date"]
    jobs.landing_climate_report_job(spark, str(folder), out, quarantine, years=(2016, 2016))
    assert [r.year for r in jobs.read_climate_report(spark, out).collect()] == [2016]


def test_delimited_tables_keep_every_value(spark, tmp_path):
    texts = [" 1/3/2015 ", 'say "so", twice', "é\nb", "", None, "NaN", "\\", '"', "a\r\nb"]
    obs = observations(spark, [obs_row(i, t, temperature_2m_mean=v, sunrise=t) for i, t in enumerate(texts) for v in (0.1 + 0.2, float("nan"), None, 1e-300)])
    for _ in range(2):
        table = catalog.register_delimited_catalog(spark, obs, sites(spark, [(1, ' O"ak, '), (2, "")]), str(tmp_path / "files"), "delimited_test")
        expected = obs.drop("ingested_at").withColumns({c: F.nullif(c, F.lit("")) for c in ("record_date", "sunrise")})
        assert table.columns[18] == "evapotranspiration" and table.count() == 36
        assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()
    assert [r.city_name for r in spark.table("delimited_test.sites").orderBy("location_id").collect()] == [' O"ak, ', None]
    spark.sql("DROP TABLE delimited_test.observations")
    assert any((tmp_path / "files" / "observations").glob("*/*.csv"))


def test_reports_on_delimited_tables_equal_those_on_the_originals(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    obs, site_list = read_observations(spark, folder), read_sites(spark, folder)
    table = catalog.register_delimited_catalog(spark, obs, site_list, str(tmp_path), "delimited_test")
    listed = spark.table("delimited_test.sites")

    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert rows(climate.monthly_climate_summary(table, listed)) == rows(climate.monthly_climate_summary(obs, site_list))
    assert rows(climate.wettest_month(table)) == rows(climate.wettest_month(obs))


def test_last_landed_file_wins_in_any_order_and_after_a_restart(spark, tmp_path):
    landed = spark.createDataFrame([("a", ts("2024-07-03")), ("b", ts("2024-07-01")), ("c", ts("2024-07-03"))], schemas.LANDING_FILES)
    files = {
        "a": [weather_line(1, "1/3/2015", mean="1"), weather_line(2, "1/3/2015", mean="1"), weather_line(2, "1/3/2015", mean="")],
        "b": [weather_line(1, "1/3/2015", mean="2"), weather_line(3, "1/3/2015", mean="2"), "x,1/3/2015"],
        "c": [weather_line(1, "1/3/2015", mean="3")],
        "unlisted": [weather_line(1, "1/3/2015", mean="4"), weather_line(9, "1/3/2015")],
    }
    for name, order in {"forwards": "abc", "backwards": "cba"}.items():
        root = tmp_path / name
        for step, arriving in enumerate([[order[0]], [order[1], "unlisted"], [order[2], order[0]]]):
            lines(spark, {f: files[f] for f in arriving}).coalesce(1).write.parquet(str(root / "lines" / f"part={step}"))
            stream = sources.landing_line_stream(spark, str(root / "lines" / "*"), 1)
            query = streams.start_landing_current_observations(
                stream, landed, str(root / "table"), str(root / "quarantine"), str(root / "checkpoint")
            )
            sources.run_available(query)
        got = streams.read_landing_current_observations(spark, str(root / "table")).orderBy("location_id").collect()
        assert [(r.location_id, r.temperature_2m_mean, r.file_name, r.line_no) for r in got] == [(1, 3.0, "c", 1), (2, None, "a", 3), (3, 2.0, "b", 2)]
        assert [(r.file_name, r.reason) for r in spark.read.parquet(str(root / "quarantine")).collect()] == [("b", "short_row")]
