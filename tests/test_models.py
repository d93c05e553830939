"""May model data and regression models: oracles where exact, invariants otherwise."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from climetrics.plans import may_data
from climetrics.sources.tables import read_observations, read_sites
from helpers import observations, obs_row, sites


@pytest.fixture(scope="module")
def may_small(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    return may_data.may_rows(read_observations(spark, data), read_sites(spark, data))


def test_split_is_repeatable_disjoint_and_partition_free(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    may = may_data.may_rows(read_observations(spark, data), read_sites(spark, data))
    one = may_data.may_train_test_split(may.repartition(1))
    many = may_data.may_train_test_split(may.repartition(13, "ingested_at"))
    a = sorted((r.location_id, r.record_date, r.ingested_at, r.side) for r in one.collect())
    b = sorted((r.location_id, r.record_date, r.ingested_at, r.side) for r in many.collect())
    assert a == b
    assert len(a) == may_data.complete_rows(may).count() >= 5000
    train = sum(1 for r in a if r[3] == "train")
    assert abs(train / len(a) - 0.8) <= 0.02
    sides = {}
    for loc, day, _, side in a:
        assert sides.setdefault((loc, day), side) == side


def test_threshold_fails_clearly_without_may_rows(spark):
    obs = observations(spark, [obs_row(1, "1/6/2016", et0_fao_evapotranspiration=3.0)])
    may = may_data.may_rows(obs, sites(spark, [(1, "Alder")]))
    with pytest.raises(Exception, match="no May evapotranspiration values"):
        may_data.low_et0_threshold(may).collect()


def test_weights_at_the_threshold(spark):
    values = [1.0, 2.0, 3.0, 4.0]
    obs = observations(
        spark,
        [
            obs_row(1, f"{i + 1}/5/2016", et0_fao_evapotranspiration=v, precipitation_hours=1.0, sunshine_duration=1.0, wind_speed_10m_max=1.0)
            for i, v in enumerate(values)
        ],
    )
    may = may_data.may_rows(obs, sites(spark, [(1, "Alder")]))
    assert may_data.low_et0_threshold(may).first().threshold == 1.0
    weights = sorted((r.et0, r.weight) for r in may_data.low_et0_training_weights(may).collect())
    assert weights == [(1.0, 1), (2.0, 1), (3.0, 1), (4.0, 1)]
    counts = may_data.may_row_counts(may).first()
    assert (counts.below_threshold, counts.at_or_below_threshold) == (0, 1)


def _objective(z, y, w, b, c, alpha, reg=0.1):
    r = y - b - z @ c
    return float((w * r * r).sum() / (2 * w.sum()) + reg * (alpha * np.abs(c).sum() + (1 - alpha) * (c @ c) / 2))


def test_counts_without_may_values_are_zero(spark):
    obs = observations(spark, [obs_row(1, "1/5/2016", et0_fao_evapotranspiration=None, precipitation_hours=1.0)])
    may = may_data.may_rows(obs, sites(spark, [(1, "Alder")]))
    counts = may_data.may_row_counts(may).first()
    assert (counts.may_rows, counts.complete_rows, counts.below_threshold, counts.at_or_below_threshold) == (1, 0, 0, 0)


def made_up_rows(spark, count):
    """Rows with 25 x 20 x 1 different feature values, made up for these tests."""
    return spark.range(count).select(
        F.col("id").alias("location_id"),
        F.lit("1/5/2016").alias("record_date"),
        (F.col("id") % 25).cast("double").alias("precipitation_hours"),
        (F.floor(F.col("id") / 25) % 20 * 1000.5).cast("double").alias("sunshine_duration"),
        F.lit(3.0).alias("wind_speed_10m_max"),
        (F.col("id") % 25 * 0.1 + F.pow(F.floor(F.col("id") / 25) % 20 - 7, 2) * 0.03 + F.pmod(F.hash("id"), F.lit(100)) * 0.01).alias("et0"),
    )
