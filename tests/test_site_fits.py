"""Fits of each site's record against plain formulas and brute force."""

import datetime as dt
import itertools
import math

import numpy as np

from climetrics.plans import site_fits
from helpers import obs_row, observations


def day(text):
    return text.strftime("%-d/%-m/%Y")


def series(site, start, values, **measure):
    (name,) = measure
    return [obs_row(site, day(start + dt.timedelta(k)), **{name: float(v)}) for k, v in enumerate(values)]


def test_seasonal_cycle_equals_least_squares(spark):
    rng = np.random.default_rng(1)
    start = dt.date(2019, 3, 1)
    t = np.array([(start + dt.timedelta(k)).timetuple().tm_yday for k in range(500)])
    values = 20 + 5 * np.cos(2 * math.pi * (t - 200) / 365.25) + rng.normal(size=500)
    rows = series(1, start, values, temperature_2m_mean=0) + series(2, start, [21.5] * 400, temperature_2m_mean=0) + series(3, start, values[:200], temperature_2m_mean=0)
    got = {r["location_id"]: r for r in site_fits.seasonal_cycle_by_site(observations(spark, rows)).collect()}
    design = np.stack([np.ones(500), np.cos(2 * math.pi * t / 365.25), np.sin(2 * math.pi * t / 365.25)], axis=1)
    mean, a, b = np.linalg.lstsq(design, values, rcond=None)[0]
    assert set(got) == {1, 2} and got[1]["days"] == 500
    assert math.isclose(got[1]["mean_temperature"], mean) and math.isclose(got[1]["amplitude"], math.hypot(a, b))
    assert math.isclose(got[1]["warmest_day"], math.atan2(b, a) / (2 * math.pi) * 365.25 % 365.25)
    assert (got[2]["amplitude"], got[2]["warmest_day"]) == (0.0, None) and math.isclose(got[2]["mean_temperature"], 21.5)


def test_return_levels_of_equal_years(spark):
    rows = series(1, dt.date(2018, 1, 1), [40.0 if k % 300 == 5 else 1.0 for k in range(730)], precipitation_sum=0)
    rows += series(2, dt.date(2018, 1, 1), [3.0] * 365, precipitation_sum=0)
    got = site_fits.extreme_rain_return_levels(observations(spark, rows)).collect()
    assert {(r["location_id"], r["return_period"], r["years"]) for r in got} == {(1, t, 2) for t in (10, 50, 100)}
    assert all(math.isclose(r["level_mm"], 40.0) for r in got)


def cost(values, starts, price):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (len(starts) - 1)


def test_steady_periods_have_the_least_cost():
    rng = np.random.default_rng(2)
    for n in (1, 2, 7, 8, 15, 16):
        for _ in range(20):
            values = np.where(np.arange(n) < rng.integers(0, n + 1), 0.0, rng.choice([0.0, 3.0])) + rng.normal(size=n)
            price = np.square(np.diff(values)).sum() / max(n - 1, 1) * math.log(n)
            cuts = [c for k in range(4) for c in itertools.combinations(range(1, n), k)]
            allowed = [s for s in ([0, *c] for c in cuts) if len(s) == 1 or min(b - a for a, b in zip(s, [*s[1:], n])) >= 4]
            assert math.isclose(cost(values, site_fits.steady_periods(values, 4), price), min(cost(values, s, price) for s in allowed), abs_tol=1e-9)
    assert site_fits.steady_periods(np.zeros(30), 4) == [0]


def test_change_points_name_the_shift(spark):
    start, days = dt.date(2015, 1, 1), 1461
    moved = [20.0 if k < 731 else 23.0 for k in range(days)]
    got = site_fits.temperature_change_points(observations(spark, series(5, start, moved, temperature_2m_mean=0))).orderBy("start_month").collect()
    assert [(r["start_month"], r["months"], r["mean_anomaly"], r["shift"]) for r in got] == [
        (dt.date(2015, 1, 1), 24, -1.5, None), (dt.date(2017, 1, 1), 24, 1.5, 3.0),
    ]
