"""Drought periods, gap filling, climate zones and the yearly model backtest.

Small tables here are made up for the tests.
"""

import datetime as dt
import itertools
import math
import os

import pytest

from climetrics import schemas
from climetrics.operators.districts import site_district_lookup
from climetrics.plans import series
from climetrics.plans import sites as site_analyses
from climetrics.sources.tables import read_observations, read_sites
from helpers import observations, obs_row, sites, ts


def test_drought_needs_three_months_and_ends_at_a_gap(spark):
    # 10 mm a day in 2011 and 2013; 2012 is dry from April on and has no August.
    rows = []
    for year in (2011, 2012, 2013):
        for month in range(1, 13):
            if (year, month) != (2012, 8):
                rows.append(obs_row(1, f"1/{month}/{year}", precipitation_sum=1.0 if year == 2012 and month >= 4 else 10.0))
    rows.append(obs_row(1, "2/1/2011", precipitation_sum=float("nan")))
    found = series.drought_periods(observations(spark, rows), sites(spark, [(1, " Alder ")])).orderBy("start_month").collect()
    # April 2012: (10 + 10 + 1) / 3 = 7 against a normal of (10 + 7 + 10) / 3 = 9, which is 77.8 percent.
    # May: 4 against 8; June and July: 1 against 7.  August to October have no three-month depth.
    # November and December: 1 against 7.  January 2013: (1 + 1 + 10) / 3 = 4 against (4 + 10) / 2, as
    # January 2011 has none and January 2012 has 10.  February 2013: 7 against (7 + 10) / 2.
    assert [tuple(r) for r in found] == [
        ("alder", dt.date(2012, 5, 1), dt.date(2012, 7, 1), 3, 14.285714),
        ("alder", dt.date(2012, 11, 1), dt.date(2013, 1, 1), 3, 14.285714),
    ]


def _km(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def _placed(spark, places):
    return spark.createDataFrame([(i, *p, None, None, None, None, "x") for i, p in places.items()], schemas.SITES)


def test_neighbours_equal_all_pairs_also_at_poles_and_date_line(spark):
    places = {i: (6 + (i * 7 % 40) / 20, 80 + (i * 11 % 40) / 20) for i in range(60)}
    places |= {100: (0.0, 179.9), 101: (0.1, -179.9), 102: (89.9, 0.0), 103: (89.9, 180.0), 104: (6.0, 80.0)}
    found = site_analyses.site_neighbours(site_analyses.site_positions(_placed(spark, places)), 50.0).collect()
    expected = {(a, b) for a, b in itertools.permutations(places, 2) if _km(places[a], places[b]) <= 50}
    assert len(found) == len(expected) and {(r.location_id, r.neighbour_id) for r in found} == expected


def test_gaps_are_filled_from_near_sites(spark):
    places = {1: (7.0, 80.0), 2: (7.1, 80.0), 3: (7.0, 80.2), 4: (9.0, 80.0), 5: (None, 80.0)}
    rows = [
        obs_row(1, "1/3/2015", precipitation_sum=5.0),
        obs_row(1, "2/3/2015", precipitation_sum=9.0, ingested_at=ts("2015-03-03")),
        obs_row(1, "2/3/2015", ingested_at=ts("2015-03-04")),  # withdrawn by the later row
        obs_row(1, "4/3/2015", precipitation_sum=0.0),
        obs_row(2, "2/3/2015", precipitation_sum=10.0),
        obs_row(3, "2/3/2015", precipitation_sum=40.0),
        obs_row(4, "3/3/2015", precipitation_sum=99.0),
        obs_row(5, "3/3/2015", precipitation_sum=99.0),
    ]
    filled = site_analyses.gap_filled_precipitation(observations(spark, rows), _placed(spark, places))
    got = {(r.location_id, r.record_date.day): (r.precipitation_mm, r.source, r.neighbours) for r in filled.collect()}
    near, far = _km(places[1], places[2]) ** -2, _km(places[1], places[3]) ** -2
    assert got.pop((1, 2)) == (pytest.approx((10 * near + 40 * far) / (near + far)), "estimated", 2)
    assert got == {
        (1, 1): (5.0, "observed", 0), (1, 3): (None, "missing", 0), (1, 4): (0.0, "observed", 0),
        (2, 2): (10.0, "observed", 0), (3, 2): (40.0, "observed", 0), (4, 3): (99.0, "observed", 0),
    }


def _spread(points, zone_of):
    total = 0.0
    for zone in set(zone_of):
        own = [p for p, z in zip(points, zone_of) if z == zone]
        centre = [sum(x) / len(own) for x in zip(*own)]
        total += sum(sum((a - c) ** 2 for a, c in zip(p, centre)) for p in own)
    return total


def test_climate_zones_are_near_the_best_split_in_any_order(spark):
    days = [(i, 20 + i * 37 % 11, i * 53 % 13, 3 + i * 29 % 7 / 2) for i in range(1, 10)]
    rows = [
        obs_row(i, "1/3/2015", temperature_2m_mean=float(t), precipitation_sum=float(p), et0_fao_evapotranspiration=e)
        for i, t, p, e in days
    ]
    rows.append(obs_row(99, "1/3/2015", temperature_2m_mean=20.0))  # lacks two means
    first = site_analyses.site_climate_zones(observations(spark, rows)).orderBy("location_id").collect()
    again = site_analyses.site_climate_zones(observations(spark, rows[::-1]).repartition(5)).orderBy("location_id").collect()
    assert first == again and [r.location_id for r in first] == list(range(1, 10))

    def scaled(values):
        mean = sum(values) / len(values)
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1))
        return [(v - mean) / sd for v in values]

    points = list(zip(*(scaled(c) for c in list(zip(*days))[1:])))
    best = min(_spread(points, z) for z in itertools.product(range(3), repeat=9))
    assert _spread(points, [r.zone for r in first]) <= 1.05 * best + 1e-9
    wet = [[r.mean_precipitation_mm for r in first if r.zone == z] for z in (1, 2, 3)]
    means = [sum(w) / len(w) for w in wet]
    assert means == sorted(means, reverse=True)


def test_climate_zones_of_few_or_no_sites(spark):
    full = {"temperature_2m_mean": 20.0, "precipitation_sum": 1.0, "et0_fao_evapotranspiration": 3.0}
    assert site_analyses.site_climate_zones(observations(spark, [])).collect() == []
    assert [r.zone for r in site_analyses.site_climate_zones(observations(spark, [obs_row(1, "1/3/2015", **full)])).collect()] == [1]
    wetter = full | {"precipitation_sum": 2.0}
    two = observations(spark, [obs_row(1, "1/3/2015", **full), obs_row(2, "1/3/2015", **wetter), obs_row(3, "1/3/2015", **full)])
    assert {r.location_id: r.zone for r in site_analyses.site_climate_zones(two).collect()} == {1: 2, 2: 1, 3: 2}


def test_drought_periods_name_listed_districts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    site_list = read_sites(spark, folder)
    found = series.drought_periods(read_observations(spark, folder), site_list)
    assert found.count() > 0
    assert found.join(site_district_lookup(site_list), "district", "left_anti").isEmpty()
    assert found.where("lowest_percent >= 75 or months <> months_between(end_month, start_month) + 1").isEmpty()
