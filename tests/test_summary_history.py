"""The monthly summary's history: worked by hand, at any moment, and as a stored table."""

import os

import pytest
from pyspark.sql import functions as F

from climetrics.plans import climate, history
from climetrics.sources.tables import read_observations, read_sites
from helpers import obs_row, observations, sites, ts


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    return read_observations(spark, folder).persist(), read_sites(spark, folder).persist()


def rows_of(summary):
    columns = ["location_id", "district", "year", "month", "site_days", "total_precipitation_hours", "mean_temperature"]
    return sorted((*r[:5], round(r[5], 6), round(r[6], 6)) for r in map(tuple, summary.select(*columns).collect()))


def test_corrections_by_hand(spark):
    def row(day, arrival, temperature, hours):
        return obs_row(1, day, ts(arrival), temperature_2m_mean=temperature, precipitation_hours=hours)

    feed = observations(spark, [
        row("1/3/2015", "2015-03-02", 20.0, 4.0),
        row("1/3/2015", "2015-03-03", 20.0, 4.0),  # sent again without a change
        row("2/3/2015", "2015-03-03", 22.0, 0.0),
        row("1/3/2015", "2015-03-09", 21.0, 4.0),  # corrected
        row("2/3/2015", "2015-03-10", None, 0.0),  # no longer counts
        row("1/3/2015", "2015-03-10", None, 4.0),
        row("1/3/2015", "2015-04-01", 19.0, 1.0),
    ])
    place = sites(spark, [(1, " Kandy ")])
    got = [tuple(r)[4:] for r in history.monthly_summary_history(feed, place).orderBy("known_from").collect()]
    moments = [ts(d).replace(tzinfo=None) for d in ("2015-03-02", "2015-03-03", "2015-03-09", "2015-03-10", "2015-04-01")]
    assert got == [
        (moments[0], moments[1], 1, 4.0, 20.0), (moments[1], moments[2], 2, 4.0, 21.0),
        (moments[2], moments[3], 2, 4.0, 21.5), (moments[4], None, 1, 1.0, 19.0),
    ]
    changes = [tuple(r)[4:] for r in history.monthly_summary_increments(feed, place).orderBy("arrival_date").collect()]
    assert changes == [(1, 4.0, 20.0), (1, 0.0, 22.0), (0, 0.0, 1.0), (-2, -4.0, -43.0), (1, 1.0, 19.0)]


def test_summary_at_past_moments(tables):
    obs, places = tables
    summaries = history.monthly_summary_history(obs, places).persist()
    for moment in ("2012-02-03 04:05:06", "2016-07-01 00:00:00", "2030-01-01 00:00:00"):
        at = F.lit(moment).cast("timestamp")
        expected = climate.current_monthly_climate_summary(obs.where(F.col("ingested_at") <= at), places)
        assert rows_of(history.summary_known_at(summaries, at)) == rows_of(expected)


def test_stored_summary_takes_each_day_once(spark, tables, tmp_path):
    obs, places = tables
    increments = history.monthly_summary_increments(obs, places).persist()
    path = str(tmp_path / "summary")
    cut = F.lit("2015-01-01").cast("date")
    for part in (increments.where(F.col("arrival_date") < cut), increments.where(F.col("arrival_date") < cut), increments):
        history.apply_increments(spark, path, part)
    expected = climate.current_monthly_climate_summary(obs, places)
    got = history.stored_summary(spark, path).withColumn("district", F.lit(""))
    assert rows_of(got) == rows_of(expected.withColumn("district", F.lit("")))
