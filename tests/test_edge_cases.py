"""Hand-made edge cases for the climate, series and quality reports.

Every row here is made up for the test.
"""

import datetime as dt
import math

import pytest

from climetrics.operators.districts import conflicting_site_names, site_district_lookup
from climetrics.plans import climate, quality, series
from helpers import observations, obs_row, sites, ts

NAN = float("nan")


@pytest.fixture()
def two_sites(spark):
    return sites(spark, [(1, "Alder"), (2, "Birch")])


def rows_of(df, *order):
    ordered = df.orderBy(*order) if order else df
    return [tuple(r) for r in ordered.collect()]


def test_monthly_summary_sums_hours_and_drops_incomplete_rows(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "1/3/2015", temperature_2m_mean=20.0, precipitation_hours=2.0, precipitation_sum=40.0),
            obs_row(1, "2/3/2015", temperature_2m_mean=None, precipitation_hours=5.0),
            obs_row(1, "3/3/2015", temperature_2m_mean=30.0, precipitation_hours=None),
            obs_row(1, "4/3/2015", temperature_2m_mean=NAN, precipitation_hours=7.0),
            obs_row(1, "5/3/2015", temperature_2m_mean=20.0, precipitation_hours=3.0, precipitation_sum=50.0),
        ],
    )
    got = rows_of(climate.monthly_climate_summary(obs, two_sites), "month")
    assert got == [(1, "alder", 2015, 3, 5.0, 20.0)]


def test_monthly_summary_year_range_and_wettest_month_without_it(spark, two_sites):
    dates = ["31/12/2009", "1/1/2010", "31/12/2019", "1/1/2020"]
    obs = observations(
        spark, [obs_row(1, d, temperature_2m_mean=25.0, precipitation_hours=float(i + 1)) for i, d in enumerate(dates)]
    )
    got = rows_of(climate.monthly_climate_summary(obs, two_sites), "year", "month")
    assert [(r[2], r[3]) for r in got] == [(2010, 1), (2019, 12)]
    assert rows_of(climate.wettest_month(obs)) == [(2020, 1, 4.0)]


def test_wettest_month_ties_and_all_zero(spark):
    tied = observations(
        spark, [obs_row(1, "5/6/2012", precipitation_hours=12.0), obs_row(2, "5/2/2012", precipitation_hours=12.0)]
    )
    assert rows_of(climate.wettest_month(tied)) == [(2012, 2, 12.0)]
    dry = observations(spark, [obs_row(1, "5/6/2012", precipitation_hours=0.0)])
    assert climate.wettest_month(dry).count() == 0


def test_district_names_normalize_and_ids_stay_apart(spark):
    site_list = sites(spark, [(1, "Alder"), (1, " BIRCH "), (1, "alder "), (2, "Cedar"), (3, "CEDAR"), (4, "  "), (5, None)])
    lookup = rows_of(site_district_lookup(site_list), "location_id")
    assert lookup == [(1, "alder", 2, 3), (2, "cedar", 1, 1), (3, "cedar", 1, 1)]
    conflicts = rows_of(conflicting_site_names(site_list), "location_id")
    assert conflicts == [(1, ["alder", "birch"], 3)]
    obs = observations(
        spark,
        [obs_row(i, "1/5/2015", temperature_2m_mean=20.0, temperature_2m_max=30.0, precipitation_hours=1.0) for i in (1, 2, 3, 4, 9)],
    )
    summary = rows_of(climate.monthly_climate_summary(obs, site_list), "location_id")
    assert [(r[0], r[1]) for r in summary] == [(1, "alder"), (2, "cedar"), (3, "cedar")]
    top = rows_of(climate.top_districts_by_max_temperature(obs, site_list), "rank")
    assert [r[1] for r in top] == ["alder", "cedar"]


def test_top_districts_round_half_up_from_exact_mean_and_tie_by_name(spark):
    site_list = sites(spark, [(1, "Birch"), (2, "Alder"), (3, "Cedar")])
    # Birch: mean of 30.00 and 30.01 is exactly 30.005 -> 30.01 (half up).
    # Alder: 30.004 rounds to 30.0; Cedar 30.0 ties with Alder and sorts after it.
    obs = observations(
        spark,
        [
            obs_row(1, "1/1/2015", temperature_2m_max=30.0),
            obs_row(1, "2/1/2015", temperature_2m_max=30.01),
            obs_row(2, "1/1/2015", temperature_2m_max=30.004),
            obs_row(3, "1/1/2015", temperature_2m_max=30.0),
            obs_row(3, "bad date", temperature_2m_max=NAN),
        ],
    )
    got = rows_of(climate.top_districts_by_max_temperature(obs, site_list), "rank")
    assert got == [(1, "birch", 30.01), (2, "alder", 30.0), (3, "cedar", 30.0)]


def test_seasons_pool_the_calendar_year(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "31/3/2015", et0_fao_evapotranspiration=2.0),
            obs_row(1, "1/4/2015", et0_fao_evapotranspiration=5.0),
            obs_row(1, "31/8/2015", et0_fao_evapotranspiration=7.0),
            obs_row(1, "1/9/2015", et0_fao_evapotranspiration=4.0),
        ],
    )
    got = rows_of(climate.seasonal_evapotranspiration(obs, two_sites), "season")
    assert got == [("alder", 2015, "Apr-Aug", 6.0), ("alder", 2015, "Sep-Mar", 3.0)]


def test_high_radiation_share_keeps_every_row(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "1/1/2015", shortwave_radiation_sum=14.0),
            obs_row(1, "2/1/2015", shortwave_radiation_sum=15.0),
            obs_row(1, "3/1/2015", shortwave_radiation_sum=16.0),
            obs_row(1, "4/1/2015", shortwave_radiation_sum=None),
            obs_row(1, "5/1/2015", shortwave_radiation_sum=NAN),
            obs_row(1, "1/2/2015", shortwave_radiation_sum=None),
            obs_row(9, "1/1/2015", shortwave_radiation_sum=20.0),
            obs_row(1, "31/2/2015", shortwave_radiation_sum=20.0),
        ],
    )
    got = {(r[0], r[1], r[2]): r[3] for r in climate.high_radiation_share(obs, two_sites).collect()}
    assert got[("alder", 2015, 1)] == 33.3
    assert got[("alder", 2015, 2)] is None
    assert got[(None, 2015, 1)] == 100.0
    assert got[("alder", None, None)] == 100.0


def test_hottest_months_ties_go_to_earlier_months(spark):
    days = [7, 8, 28, 29, 31]
    rows = [obs_row(1, f"{d}/{m}/2016", temperature_2m_max=30.0) for m in (1, 3, 5, 7) for d in days]
    got = rows_of(climate.hottest_months_weekly_max(observations(spark, rows)), "month", "week_of_month")
    assert sorted({r[1] for r in got}) == [1, 3, 5]
    assert [r[2] for r in got if r[1] == 1] == [1, 2, 4, 5]


def test_hot_month_share_exactly_at_the_limit_is_not_hot(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "1/1/2015", temperature_2m_mean=29.9),
            obs_row(1, "2/1/2015", temperature_2m_mean=30.1),
            obs_row(1, "1/2/2015", temperature_2m_mean=30.1),
            obs_row(1, "1/3/2015", temperature_2m_mean=None),
        ],
    )
    got = rows_of(climate.hot_month_share(obs, two_sites))
    assert got == [("alder", 2, 1, 50.0)]


def test_extreme_days_count_site_days_once_and_are_monotone(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "1/1/2015", precipitation_sum=40.0, wind_gusts_10m_max=60.0),
            obs_row(1, "1/1/2015", precipitation_sum=40.0, wind_gusts_10m_max=60.0),
            obs_row(1, "01/01/2015", precipitation_sum=10.0, wind_gusts_10m_max=60.0),
            obs_row(1, "2/1/2015", precipitation_sum=NAN, wind_gusts_10m_max=90.0),
            obs_row(2, "2/1/2015", precipitation_sum=35.0, wind_gusts_10m_max=55.0),
        ],
    )
    counts = {}
    for p in (30.0, 36.0, 50.0):
        counts[p] = dict(climate.extreme_weather_days(obs, two_sites, p, 50.0).collect())
    assert counts[30.0] == {"alder": 1, "birch": 1}
    assert counts[36.0] == {"alder": 1, "birch": 0}
    assert counts[50.0] == {"alder": 0, "birch": 0}


def test_wettest_days_count_repeats_once_and_break_ties_by_date(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "1/1/2015", precipitation_sum=50.0),
            obs_row(1, "1/1/2015", precipitation_sum=50.0),
            obs_row(2, "1/1/2015", precipitation_sum=50.0),
            obs_row(1, "3/1/2015", precipitation_sum=50.0),
            obs_row(1, "4/1/2015", precipitation_sum=70.0),
            obs_row(1, "5/1/2015", precipitation_sum=None),
        ],
    )
    site_list = sites(spark, [(1, "Alder"), (2, "alder")])
    got = rows_of(climate.wettest_days_per_district(obs, site_list), "position")
    assert got == [
        ("alder", 1, 1, dt.date(2015, 1, 4), 70.0),
        ("alder", 2, 1, dt.date(2015, 1, 1), 50.0),
        ("alder", 3, 2, dt.date(2015, 1, 1), 50.0),
    ]


def test_rank_by_year_shares_ranks_on_ties(spark):
    site_list = sites(spark, [(i, f"d{i}") for i in range(1, 8)])
    totals = [10.0, 10.0, 9.0, 8.0, 7.0, 7.0, 1.0]
    obs = observations(spark, [obs_row(i + 1, "1/1/2015", precipitation_sum=t) for i, t in enumerate(totals)])
    got = rows_of(climate.district_precipitation_rank_by_year(obs, site_list), "rank", "district")
    assert [(r[1], r[3]) for r in got] == [("d1", 1), ("d2", 1), ("d3", 3), ("d4", 4), ("d5", 5), ("d6", 5)]


def test_year_over_year_does_not_bridge_gaps(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "1/1/2015", precipitation_sum=10.0),
            obs_row(1, "1/1/2016", precipitation_sum=15.0),
            obs_row(1, "1/1/2018", precipitation_sum=5.0),
            obs_row(1, "1/1/2019", precipitation_sum=0.0),
            obs_row(1, "1/1/2020", precipitation_sum=3.0),
        ],
    )
    got = rows_of(climate.year_over_year_precipitation_change(obs, two_sites), "year")
    assert got[1] == ("alder", 2016, 15.0, 10.0, 5.0, 50.0)
    assert got[2] == ("alder", 2018, 5.0, None, None, None)
    assert got[4] == ("alder", 2020, 3.0, 0.0, 3.0, None)


def test_wind_sectors_boundaries(spark, two_sites):
    directions = [0.0, 22.4, 22.5, 337.5, 359.9, 360.0, -45.0, 180.0]
    obs = observations(spark, [obs_row(1, "1/1/2015", wind_direction_10m_dominant=d, wind_speed_10m_max=10.0) for d in directions])
    got = dict((r[1], r[2]) for r in climate.wind_direction_sectors(obs, two_sites).collect())
    assert got == {"N": 5, "NE": 1, "NW": 1, "S": 1}


def test_trend_slope_of_linear_annual_means(spark, two_sites):
    obs = observations(
        spark, [obs_row(1, f"1/6/{y}", temperature_2m_mean=20.0 + 0.5 * (y - 2010)) for y in range(2010, 2016)]
    )
    (row,) = climate.temperature_trend_by_district(obs, two_sites).collect()
    assert (row.years, row.first_year, row.last_year) == (6, 2010, 2015)
    assert math.isclose(row.slope_per_year, 0.5, rel_tol=1e-9)


def test_current_row_takes_latest_arrival_then_largest_value(spark, two_sites):
    obs = observations(
        spark,
        [
            obs_row(1, "1/3/2015", ts("2015-03-02"), temperature_2m_mean=20.0, precipitation_hours=1.0),
            obs_row(1, "01/03/2015", ts("2015-03-05"), temperature_2m_mean=22.0, precipitation_hours=2.0),
            obs_row(1, "1/3/2015", ts("2015-03-05"), temperature_2m_mean=None, precipitation_hours=9.0),
            obs_row(1, "2/3/2015", ts("2015-03-03"), temperature_2m_mean=25.0, precipitation_hours=1.0),
            obs_row(1, "2/3/2015", ts("2015-03-09"), temperature_2m_mean=None, precipitation_hours=1.0),
        ],
    )
    got = rows_of(climate.current_monthly_climate_summary(obs, two_sites))
    assert got == [(1, "alder", 2015, 3, 1, 2.0, 22.0)]


def test_dry_spells_break_on_gaps_and_belong_to_their_first_year(spark):
    dry = ["29/12/2015", "30/12/2015", "31/12/2015", "1/1/2016", "3/1/2016", "4/1/2016"]
    rows = [obs_row(1, d, precipitation_sum=0.0) for d in dry]
    rows.append(obs_row(1, "5/1/2016", precipitation_sum=NAN))
    rows.append(obs_row(1, "6/1/2016", precipitation_sum=0.0))
    rows.append(obs_row(1, "7/1/2016", precipitation_sum=0.0))
    # A later correction makes 3 January wet: the current row wins.
    rows.append(obs_row(1, "3/1/2016", ts("2025-01-01"), precipitation_sum=1.0))
    got = rows_of(series.longest_dry_spell(observations(spark, rows)), "year")
    assert got == [(1, 2015, 4, dt.date(2015, 12, 29)), (1, 2016, 2, dt.date(2016, 1, 6))]


def test_hot_spells_need_three_days(spark):
    temps = {1: 33.0, 2: 34.0, 3: 35.0, 4: 31.0, 5: 33.0, 6: 33.0, 8: 33.0}
    rows = [obs_row(1, f"{d}/5/2016", temperature_2m_max=t) for d, t in temps.items()]
    got = rows_of(series.hot_day_spells(observations(spark, rows), threshold=32.0))
    assert got == [(1, dt.date(2016, 5, 1), dt.date(2016, 5, 3), 3, 35.0)]
    assert series.hot_day_spells(observations(spark, rows), threshold=33.5).count() == 0


def test_seven_day_totals_count_missing_days_as_zero(spark):
    values = {1: 5.0, 2: 5.0, 9: 20.0, 10: None, 12: 1.0}
    rows = [obs_row(1, f"{d}/5/2016", precipitation_sum=v) for d, v in values.items()]
    got = rows_of(series.max_7day_precipitation(observations(spark, rows)))
    assert got == [(1, 2016, 21.0, dt.date(2016, 5, 12))]


def test_record_high_first_date_and_distinct_days(spark):
    rows = [
        obs_row(1, "3/5/2016", temperature_2m_max=36.0),
        obs_row(1, "3/5/2016", temperature_2m_max=36.0),
        obs_row(1, "1/5/2016", temperature_2m_max=36.0),
        obs_row(1, "2/5/2016", temperature_2m_max=NAN),
        obs_row(2, "2/5/2016", temperature_2m_max=None),
    ]
    got = rows_of(climate.record_high_temperature_by_site(observations(spark, rows)))
    assert got == [(1, 36.0, dt.date(2016, 5, 1), 2)]


def test_quality_report_counts_each_defect(spark):
    base = dict(temperature_2m_mean=25.0, precipitation_hours=1.0)
    rows = [
        obs_row(1, "1/5/2016", ts("2016-05-01"), **base),
        obs_row(1, "1/5/2016", ts("2016-05-01"), **base),
        obs_row(1, "1/5/2016", ts("2016-05-04"), temperature_2m_mean=26.0, precipitation_hours=1.0),
        obs_row(1, "30/2/2016", ts("2016-05-01"), temperature_2m_mean=NAN, precipitation_hours=NAN),
        obs_row(2, "1/5/2016", ts("2016-05-03", 0, 0), **base),
    ]
    site_list = sites(spark, [(1, "Alder")])
    got = {r.location_id: r for r in quality.observation_quality_report(observations(spark, rows), site_list).collect()}
    one = got[1]
    assert (one.row_count, one.bad_dates, one.missing_mean_temp, one.nan_values) == (4, 1, 1, 2)
    assert (one.exact_repeats, one.corrected_days, one.late_rows, one.listed) == (1, 1, 1, True)
    two = got[2]
    assert (two.late_rows, two.listed) == (0, False)


def test_physical_checks_skip_missing_inputs(spark):
    rows = [
        obs_row(1, "1/5/2016", temperature_2m_min=30.0, temperature_2m_max=20.0, temperature_2m_mean=25.0),
        obs_row(1, "2/5/2016", precipitation_sum=-1.0, rain_sum=None, precipitation_hours=25.0),
        obs_row(1, "3/5/2016", precipitation_sum=-1.0, rain_sum=0.0, wind_direction_10m_dominant=360.0),
        obs_row(1, "4/5/2016", wind_gusts_10m_max=NAN, wind_speed_10m_max=10.0),
    ]
    got = sorted((r.record_date, r.failed_check) for r in quality.physical_consistency_violations(observations(spark, rows)).collect())
    assert got == [
        ("1/5/2016", "mean_outside"),
        ("1/5/2016", "min_above_max"),
        ("2/5/2016", "hours_range"),
        ("3/5/2016", "direction_range"),
        ("3/5/2016", "negative_depth"),
        ("3/5/2016", "rain_above_precipitation"),
    ]


def test_wet_spells_and_rain_day_share(spark, two_sites):
    values = {1: 2.0, 2: 0.5, 3: 0.0, 4: 3.0, 5: 1.0, 6: 1.0, 8: 4.0}
    rows = [obs_row(1, f"{d}/5/2016", precipitation_sum=v) for d, v in values.items()]
    rows.append(obs_row(1, "4/5/2016", precipitation_sum=3.0))
    obs = observations(spark, rows)
    got = rows_of(series.longest_wet_spell(obs))
    assert got == [(1, 2016, 3, dt.date(2016, 5, 4), 5.0)]
    share = rows_of(climate.rain_day_frequency(obs, two_sites))
    assert share == [("alder", 5, 7, 5, 5 / 7)]
