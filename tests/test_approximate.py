"""Approximate reports stay within their error bounds of a brute-force answer."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from climetrics.operators.cleaning import measure_columns, typed_observations
from climetrics.operators.districts import with_district
from climetrics.plans import approximate
from climetrics.sources.tables import read_observations, read_sites


def _within_rank(values, v, p, err=0.01):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= max(1, math.ceil((p - err) * n)) and above >= max(1, math.ceil((1 - p - err) * n))


def test_quartiles_within_one_percent_rank(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    obs, sites = read_observations(spark, data), read_sites(spark, data)
    et0 = "et0_fao_evapotranspiration"
    values = defaultdict(list)
    for r in with_district(measure_columns(obs, [et0]), sites).where(f"{et0} IS NOT NULL").collect():
        values[r.district].append(r[et0])
    got = approximate.approximate_et0_quartiles_by_district(obs, sites).collect()
    assert {r.district for r in got} == set(values)
    for r in got:
        vals = values[r.district]
        assert r.n == len(vals)
        assert r.q25 <= r.q50 <= r.q75
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _within_rank(vals, q, p), (r.district, p, q)


def test_p95_within_one_percent_rank(spark, data_root):
    data = os.path.join(data_root, "odd")
    obs, sites = read_observations(spark, data), read_sites(spark, data)
    values = defaultdict(list)
    rows = with_district(typed_observations(obs, ["precipitation_sum"]), sites).where("precipitation_sum IS NOT NULL")
    for r in rows.collect():
        values[(r.district, r.month)].append(r.precipitation_sum)
    got = approximate.approximate_precipitation_p95_by_district_month(obs, sites).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.district, r.month)]
        assert r.n == len(vals) and _within_rank(vals, r.p95, 0.95)


def test_reporting_sites_within_five_percent(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    obs, sites = read_observations(spark, data), read_sites(spark, data)
    exact = {
        (r.district, r.year): (r.sites, r.rows)
        for r in with_district(typed_observations(obs, []), sites)
        .groupBy("district", "year")
        .agg(F.count_distinct("location_id").alias("sites"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = approximate.approximate_reporting_sites(obs, sites).collect()
    assert len(got) == len(exact)
    for r in got:
        sites_n, rows_n = exact[(r.district, r.year)]
        assert r.row_count == rows_n
        if sites_n < 20:
            assert r.approx_sites == sites_n
        else:
            assert abs(r.approx_sites - sites_n) <= 0.05 * sites_n
