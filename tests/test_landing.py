"""Landing-file parsing on hand-made lines (all made up for the test)."""

import datetime as dt
import os

from climetrics.sources import landing
from helpers import lines

HEADER = (
    "location_id,record_date,weather_code,temperature_2m_max,temperature_2m_min,temperature_2m_mean,"
    "apparent_temperature_max,apparent_temperature_min,apparent_temperature_mean,daylight_duration,"
    "sunshine_duration,precipitation_sum,rain_sum,precipitation_hours,wind_speed_10m_max,wind_gusts_10m_max,"
    "wind_direction_10m_dominant,shortwave_radiation_sum,et0_fao_evapotranspiration,sunrise,sunset"
)
SITE_HEADER = "location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name"


def weather_line(loc="7", date="5/6/2023", code="61", et0="3.5", extra=""):
    values = [loc, date, code, "31.1", "22.8", "26.9", "", "25", "29.9", "44184.72", "8924.78", "109.4", "109.4",
              "24", "7.7", "17.7", "220", "11.15", et0, "2023-06-05T06:27", "2023-06-05T18:20"]
    return ",".join(values) + extra


def test_weather_lines_parse_and_reject_in_order(spark):
    files = {
        "landing/2023/locations/weather_a.csv": [
            HEADER + "\r",
            weather_line() + "\r",
            "",
            "   ",
            HEADER.upper(),
            weather_line(loc=" 8 ", date="07/06/2023", code="3.5", et0="NaN"),
            weather_line(et0="1e3", extra=',"note, with comma",' + "x" * 5000),
            "7,5/6/2023,61,31.1",
            ",5/6/2023" + ",1" * 19,
            "x7,5/6/2023" + ",1" * 19,
            "7," + ",1" * 19,
            "7,30/2/2023" + ",1" * 19,
            "7,5/6/2023,1,n/a,-,err,Infinity,1,5,,,,,",
        ],
    }
    df = lines(spark, files)
    rows = {r.line_no: r for r in landing.ingest_landing_files(df).collect()}
    assert sorted(rows) == [2, 6, 7, 13]
    assert rows[2].location_id == 7 and rows[2].record_date == dt.date(2023, 6, 5)
    assert rows[2].apparent_temperature_max is None and rows[2].et0_fao_evapotranspiration == 3.5
    assert rows[2].sunset == "2023-06-05T18:20"
    assert rows[6].location_id == 8 and rows[6].weather_code is None
    assert rows[6].et0_fao_evapotranspiration is None
    assert rows[7].et0_fao_evapotranspiration == 1000.0
    r13 = rows[13]
    assert (r13.temperature_2m_max, r13.temperature_2m_min, r13.temperature_2m_mean) == (None, None, None)
    assert (r13.apparent_temperature_max, r13.apparent_temperature_min, r13.apparent_temperature_mean) == (None, 1.0, 5.0)
    assert r13.sunrise is None and r13.et0_fao_evapotranspiration is None
    rejects = {r.line_no: (r.kind, r.reason) for r in landing.landing_rejects(df).collect()}
    assert rejects == {
        8: ("weather", "short_row"),
        9: ("weather", "missing_id"),
        10: ("weather", "bad_id"),
        11: ("weather", "missing_date"),
        12: ("weather", "bad_date"),
    }


def test_site_files_by_base_name_keep_text(spark):
    files = {
        "landing/locations/weather_b.csv": [HEADER, weather_line()],
        "landing/2023/LOCATION_sites.csv": [
            SITE_HEADER + "\r",
            '17,7.18,80.41,212,19800,Asia/Colombo,0530,"Alder, North"\r',
            "18,7.1,80.4,,19800,Asia/Colombo,+0530,  Velmora  ",
            "19,7.1,80.4,5,x,Asia/Colombo,0530,",
            "20,7.1,80.4",
        ],
    }
    df = lines(spark, files)
    sites = {r.location_id: r for r in landing.ingest_site_files(df).collect()}
    assert sorted(sites) == [17, 18]
    assert sites[17].city_name == "Alder, North" and sites[17].timezone_abbreviation == "0530"
    assert sites[17].elevation == 212.0 and sites[17].utc_offset_seconds == 19800
    assert sites[18].city_name == "Velmora" and sites[18].elevation is None
    assert [r.location_id for r in landing.ingest_landing_files(df).collect()] == [7]
    rejects = {(r.file_name, r.line_no): r.reason for r in landing.landing_rejects(df).collect()}
    assert rejects == {
        ("landing/2023/LOCATION_sites.csv", 4): "missing_name",
        ("landing/2023/LOCATION_sites.csv", 5): "short_row",
    }


def test_inferred_schema_types(spark):
    df = lines(spark, {"w1.csv": [HEADER, weather_line(), weather_line(loc="12345678901")]})
    got = {r.column_name: r.data_type for r in landing.inferred_landing_schema(df).collect()}
    assert got["location_id"] == "bigint"
    assert got["record_date"] == "string"
    assert got["weather_code"] == "int"
    assert got["temperature_2m_max"] == "double"
    assert got["apparent_temperature_max"] == "string"
    assert got["sunrise"] == "timestamp"


def test_landing_directory_splits_by_base_name(spark, tmp_path):
    # A made-up landing folder: the directory name must not make a site file.
    folder = tmp_path / "locations"
    folder.mkdir()
    (folder / "weather.csv").write_text(HEADER + "\r\n" + weather_line() + "\r\n\r\n" + HEADER + "\r\n" + weather_line(loc="9") + "\r\n")
    (folder / "LOCATION_a.csv").write_text(SITE_HEADER + "\n" + '7,7.1,80.4,5,19800,Asia/Colombo,0530,"Alder, North"\n')
    obs, site_rows = landing.read_landing_dir(spark, str(tmp_path))
    got = sorted((r.location_id, r.line_no) for r in obs.collect())
    assert got == [(7, 2), (9, 5)]
    (site,) = site_rows.collect()
    assert site.city_name == "Alder, North" and site.file_name.endswith("LOCATION_a.csv")


def test_line_numbers_hold_across_splits(spark, tmp_path):
    texts = {f"{name}.csv": [f"{name} {k} " + "x" * (k % 50) for k in range(n)] for name, n in (("a", 3000), ("b", 40), ("c", 1))}
    for name, text in texts.items():
        (tmp_path / name).write_text("\n".join(text) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = landing.read_landing_files(spark, str(tmp_path))
        got = {(r.file_name.split("/")[-1], r.line_no): r.line for r in df.collect()}
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {(name, k + 1): line for name, text in texts.items() for k, line in enumerate(text)}


def test_inferred_schema_matches_the_csv_reader(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "landing_lines.parquet"))
    checked = landing.checked_lines(table)
    clean = checked.where(
        (F.col("kind") == "weather") & F.col("reason").isNull() & (F.size("fields") == 21) & ~F.col("text").contains('"')
    )
    texts = [r.text for r in clean.select("text").collect()]
    path = tmp_path / "weather.csv"
    path.write_text(HEADER + "\n" + "\n".join(texts) + "\n")
    expected = {f.name: f.dataType.simpleString() for f in spark.read.csv(str(path), header=True, inferSchema=True).schema}
    got = {r.column_name: r.data_type for r in landing.inferred_landing_schema(lines(spark, {"weather.csv": [HEADER, *texts]})).collect()}
    assert got == expected
