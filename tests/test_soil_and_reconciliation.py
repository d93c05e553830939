"""Water in the soil by hand-worked days, and landed observations against the feed."""

import datetime as dt

from helpers import obs_row, observations, ts

from climetrics.plans.quality import landing_feed_reconciliation
from climetrics.plans.soil_water import soil_water_by_site_season


def _day(site, date, rain, loss, sent="2024-07-01"):
    return obs_row(site, date, ts(sent), precipitation_sum=rain, et0_fao_evapotranspiration=loss)


def test_water_is_limited_and_carries_over(spark):
    rows = [
        # Rain on full soil is lost; then 60 mm go, a day without a row changes nothing.
        _day(1, "29/8/2020", 30.0, 0.0), _day(1, "30/8/2020", 0.0, 60.0),
        # A value missing in the latest row counts as missing.
        _day(1, "1/9/2020", 50.0, 0.0), _day(1, "1/9/2020", None, 0.0, "2024-07-02"),
        # The soil can't lose more than it has; exactly 50 mm are not dry.
        _day(1, "2/9/2020", 0.0, 70.0), _day(1, "3/9/2020", 50.0, float("nan")), _day(1, "4/9/2020", 50.0, 0.0), _day(1, "x", 0.0, 9.0),
        _day(2, "31/12/2020", None, None), _day(2, "1/1/2021", None, None),
    ]
    got = sorted(map(tuple, soil_water_by_site_season(observations(spark, rows)).collect()))
    assert got == [
        (1, 2020, "Apr-Aug", 3, 2, 40.0), (1, 2020, "Sep-Mar", 4, 3, 0.0),
        (2, 2020, "Sep-Mar", 1, 0, 100.0), (2, 2021, "Sep-Mar", 1, 0, 100.0),
    ]
    assert soil_water_by_site_season(observations(spark, [])).count() == 0


def test_landed_observations_against_the_feed(spark):
    feed = [
        obs_row(1, "1/5/2020", ts("2020-05-02"), 3, rain_sum=1.0), obs_row(1, "1/5/2020", ts("2020-05-02"), 3, rain_sum=1.0),
        obs_row(2, "1/5/2020", ts("2020-05-02"), 3, rain_sum=1.0), obs_row(2, "1/5/2020", ts("2020-05-03"), 3, rain_sum=2.0),
        obs_row(3, "1/5/2020", ts("2020-05-02"), 4, rain_sum=1.0), obs_row(9, "1/5/2020", ts("2020-05-02"), 3, rain_sum=1.0),
        obs_row(5, "01/05/2020", ts("2020-05-02"), 3, rain_sum=1.0, precipitation_sum=float("nan")),
    ]
    landed = observations(spark, [obs_row(k, None, None, 3, rain_sum=1.0) for k in range(1, 6)]).selectExpr(
        "* EXCEPT (record_date)", "DATE'2020-05-01' AS record_date", "'f' AS file_name", "location_id + 10 AS line_no"
    )
    got = sorted(map(tuple, landing_feed_reconciliation(landed, observations(spark, feed)).collect()))
    day = dt.date(2020, 5, 1)
    assert got == [(k, day, status, "f", k + 10) for k, status in enumerate(["held", "overtaken", "altered", "missing", "held"], 1)]
