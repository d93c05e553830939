"""The reusable operators on small made-up frames, checked against brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from climetrics.functions.rounding import exact_above, exact_mean_rounded, exact_share_rounded
from climetrics.operators.quantiles import lower_quantile, lower_quantile_row
from climetrics.operators.ranking import rank_within, top_k, top_n_per_group
from climetrics.operators.runs import consecutive_runs, run_extents
from climetrics.operators.versions import current_rows


def test_top_n_per_group_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(5), rng.randrange(30), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, position="pos").collect()
    expected = {}
    for g, v, i in sorted(rows, key=lambda r: (r[0], -r[1], r[2])):
        expected.setdefault(g, [])
        if len(expected[g]) < 3:
            expected[g].append(i)
    assert {g: [r.id for r in sorted((r for r in got if r.g == g), key=lambda r: r.pos)] for g in expected} == expected


def test_top_k_and_shared_ranks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 7), ("d", 1)], "k string, v int")
    assert [(r.k, r.rank) for r in top_k(df, [F.desc("v"), F.asc("k")], 3).orderBy("rank").collect()] == [
        ("b", 1),
        ("c", 2),
        ("a", 3),
    ]
    ranks = {r.k: r.r for r in rank_within(df.withColumn("g", F.lit(1)), ["g"], [F.desc("v")], "r").collect()}
    assert ranks == {"b": 1, "c": 1, "a": 3, "d": 4}


def test_current_rows_ignore_row_order(spark):
    def t(hour):
        return dt.datetime(2020, 1, 1, hour, tzinfo=dt.timezone.utc)

    rows = [
        (1, dt.date(2020, 1, 1), t(1), 5.0, "a"),
        (1, dt.date(2020, 1, 1), t(3), None, "b"),
        (1, dt.date(2020, 1, 1), t(3), 2.0, "c"),
        (2, dt.date(2020, 1, 1), t(2), 1.0, "d"),
    ]
    schema = "location_id long, record_date date, ingested_at timestamp, v double, tag string"
    for ordering in (rows, list(reversed(rows))):
        df = spark.createDataFrame(ordering, schema).repartition(3)
        got = {r.location_id: (r.tag, r.n) for r in current_rows(df, ["v"], ["tag"], versions="n").collect()}
        assert got == {1: ("c", 3), 2: ("d", 1)}


def test_runs_of_consecutive_days(spark):
    days = [1, 2, 3, 5, 6, 9]
    df = spark.createDataFrame([(1, dt.date(2020, 3, d), True) for d in days] + [(1, dt.date(2020, 3, 4), False)], "location_id long, record_date date, f boolean")
    got = sorted((r.start_date.day, r.days) for r in run_extents(consecutive_runs(df, "f")).collect())
    assert got == [(1, 3), (5, 2), (9, 1)]


def test_lower_quantile_is_the_smallest_value_covering_p(spark):
    rng = random.Random(3)
    for n in (1, 2, 3, 4, 5, 9, 40, 101):
        values = [rng.randrange(20) / 4 for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
        got = df.agg(lower_quantile("x", 0.25)).first()[0]
        s = sorted(values)
        assert got == min(v for v in s if sum(1 for w in s if w <= v) * 4 >= n)


@pytest.mark.parametrize("p", [0.0, 0.001, 0.25, 0.5, 0.999, 1.0])
def test_lower_quantile_row_counts_only_near_the_quantile(spark, p):
    rng = random.Random(5)
    different = [rng.random() for _ in range(20_000)]
    for values in (different, [round(v, 1) for v in different[:999]], [2.5], []):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(3)
        row = lower_quantile_row(df, "x", p, accuracy=1000).first()
        assert row["value_count"] == len(values)
        assert row["value"] == (sorted(values)[max(math.ceil(p * len(values)), 1) - 1] if values else None)


def test_exact_rounding_and_comparisons(spark):
    df = spark.createDataFrame([(1, 1.005), (1, 1.005), (2, -1.005), (3, 29.9), (3, 30.1), (4, None)], "g int, x double")
    out = {
        r.g: r
        for r in df.groupBy("g")
        .agg(
            exact_mean_rounded("x", 2).alias("m"),
            exact_above(F.sum(F.col("x").cast("decimal(28,8)")), F.count("x"), 30.0).alias("above"),
            exact_share_rounded(F.count_if(F.col("x") > 1), F.count("x"), 1).alias("share"),
        )
        .collect()
    }
    assert out[1].m == 1.01 and out[2].m == -1.01 and out[3].m == 30.0
    assert out[3].above is False and out[4].m is None and out[4].share is None
    assert out[3].share == 100.0 and math.isclose(out[1].share, 100.0)
