"""Storms and common heavy rain against brute force over made-up sites and days."""

import datetime as dt
import itertools
import math
import random

from climetrics import schemas
from climetrics.operators.components import connected_components
from climetrics.plans import rain_events
from helpers import obs_row, observations


def text(day):
    return f"{day.day}/{day.month}/{day.year}"


def placed(spark, places):
    rows = [(i, lat, lon, None, 0, "UTC", "0", name) for i, lat, lon, name in places]
    return spark.createDataFrame(rows, schemas.SITES)


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 230)] + [(5, 5), (230, 229)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, 7: 7, **{k: 7 for k in range(200, 231)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_storms_equal_brute_force(spark):
    rng = random.Random(3)
    # A degree of latitude is about 111 km.
    places = {k: (rng.uniform(0, 1.2), rng.uniform(0, 1.2)) for k in range(25)}
    sites = placed(spark, [(k, *p, "x") for k, p in places.items()] + [(99, None, 1.0, "x")])
    start = dt.date(2020, 12, 20)
    wet = {(s, start + dt.timedelta(rng.randrange(30))): float(rng.randint(100, 180)) for s in range(25) for _ in range(4)}
    rows = [obs_row(s, text(d), precipitation_sum=mm) for (s, d), mm in wet.items()]
    rows += [obs_row(99, text(start), precipitation_sum=500.0), obs_row(1, text(start + dt.timedelta(50)), precipitation_sum=99.9)]

    def near(a, b):
        (la, lo), (lb, lp) = (map(math.radians, places[x]) for x in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h)) <= 25

    storms, left = [], set(wet)
    while left:
        storm, todo = set(), [left.pop()]
        while todo:
            s, d = todo.pop()
            storm.add((s, d))
            linked = {(t, e) for t, e in left if abs((e - d).days) <= 1 and near(s, t)}
            left -= linked
            todo += linked
        first = min(d for _, d in storm)
        storms.append((first, min(s for s, d in storm if d == first), max(d for _, d in storm), len({s for s, _ in storm}), len(storm), max(wet[x] for x in storm)))
    got = [tuple(r) for r in rain_events.storm_events(observations(spark, rows), sites).collect()]
    assert sorted(got) == sorted(storms) and len(storms) < len(wet)


def test_sets_of_wet_districts_equal_brute_force(spark):
    rng = random.Random(4)
    names = ["b", "a", "é", "d"]
    start = dt.date(2021, 1, 1)
    depths = {}
    for k in range(150):
        storm = rng.random() < 0.1
        for s in range(4):
            depths[s, k] = round(rng.uniform(20, 40) if storm and s < 3 else rng.uniform(0, 21), 1)
    rows = [obs_row(s, text(start + dt.timedelta(k)), precipitation_sum=mm) for (s, k), mm in depths.items()]
    sites = placed(spark, [(s, None, None, n) for s, n in enumerate(names)])
    heavy = []
    for s in range(4):
        ordered = sorted(depths[s, k] for k in range(150))
        heavy.append({k for k in range(150) if depths[s, k] > ordered[math.ceil(0.9 * 150) - 1]})
    expected = {}
    for size in (2, 3, 4):
        for some in itertools.combinations(range(4), size):
            days = len(set.intersection(*(heavy[s] for s in some)))
            if days >= 5:
                expected[tuple(sorted(names[s] for s in some))] = (days, days / 150 / math.prod(len(heavy[s]) / 150 for s in some))
    got = {tuple(r["districts"]): (r["days"], r["lift"]) for r in rain_events.districts_wet_together(observations(spark, rows), sites, least_days=5).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[k][0] == v[0] and math.isclose(got[k][1], v[1]) for k, v in expected.items())
