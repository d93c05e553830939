"""The May model data: rows, low-ET0 threshold, weights, standardization, split.

The regression of May evapotranspiration (ET0) on precipitation hours,
sunshine and wind needs a few deterministic steps before any model is fit.
May rows are rows with a usable date in May whose site is listed; a row is
complete when the three features and ET0 are all present.  A day is "low"
when its ET0 is under the 25th percentile of May ET0.

Scalars (the threshold, feature means and deviations) are computed as one-row
aggregates and used through scalar subqueries, so no value passes through
the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetrics.functions.rounding import round_half_up
from climetrics.operators.cleaning import typed_observations
from climetrics.operators.districts import listed_site_ids
from climetrics.operators.quantiles import approx_quantile, lower_quantile_row

FEATURES = ["precipitation_hours", "sunshine_duration", "wind_speed_10m_max"]
TARGET = "et0_fao_evapotranspiration"
LOW_QUANTILE = 0.25
LOW_WEIGHT = 4
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8


def may_rows(obs: DataFrame, sites: DataFrame, month: int = 5) -> DataFrame:
    """Rows of one calendar month (all years) whose site is listed; repeats kept."""
    rows = typed_observations(obs, [*FEATURES, TARGET]).where(F.col("month") == month)
    return rows.join(listed_site_ids(sites), "location_id", "left_semi")


def complete_rows(may: DataFrame) -> DataFrame:
    """May rows with all three features and the target present."""
    return may.dropna(subset=[*FEATURES, TARGET])


def _no_values_error(count: Column) -> Column:
    return F.when(
        count == 0, F.raise_error(F.lit("no May evapotranspiration values: cannot define a low-ET0 threshold"))
    )


def low_et0_threshold(may: DataFrame, exact: bool = True) -> DataFrame:
    """One row: the 25th percentile of ET0 (a data value) and the number of values.

    Fails with a clear error when there is no value.
    """
    if exact:
        out = lower_quantile_row(may, TARGET, LOW_QUANTILE).withColumnRenamed("value", "threshold")
    else:
        out = may.agg(approx_quantile(TARGET, LOW_QUANTILE).alias("threshold"), F.count(TARGET).alias("value_count"))
    return out.select(
        F.coalesce(_no_values_error(F.col("value_count")), F.col("threshold")).cast("double").alias("threshold"),
        "value_count",
    )


def threshold_value(may: DataFrame) -> Column:
    """The exact low-ET0 threshold as a scalar-subquery column (NULL when there is no value)."""
    return lower_quantile_row(may, TARGET, LOW_QUANTILE).select(F.col("value").cast("double")).scalar()


def may_et0_range(may: DataFrame) -> DataFrame:
    """Smallest, largest and range of ET0 (range rounded half up to 2 dp)."""
    out = may.agg(F.min(TARGET).alias("min_et0"), F.max(TARGET).alias("max_et0"))
    diff = F.col("max_et0").cast("decimal(38,12)") - F.col("min_et0").cast("decimal(38,12)")
    return out.select("min_et0", "max_et0", F.round(diff, 2).cast("double").alias("et0_range"))


def may_row_counts(may: DataFrame) -> DataFrame:
    """All May rows, complete rows, and complete rows below / at-or-below the threshold."""
    thr = threshold_value(may)
    complete = F.col(TARGET).isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return may.agg(
        F.count(F.lit(1)).alias("may_rows"),
        F.count_if(complete).alias("complete_rows"),
        F.count_if(complete & (F.col(TARGET) < thr)).alias("below_threshold"),
        F.count_if(complete & (F.col(TARGET) <= thr)).alias("at_or_below_threshold"),
    )


def with_low_target_weight(complete: DataFrame, threshold: Column, weight: int = LOW_WEIGHT) -> DataFrame:
    """Adds ``weight``: ``weight`` for ET0 strictly below the threshold, 1 otherwise."""
    return complete.withColumn("weight", F.when(F.col(TARGET) < threshold, weight).otherwise(1).cast("int"))


def low_et0_training_weights(may: DataFrame) -> DataFrame:
    """Complete May rows with their training weight."""
    weighted = with_low_target_weight(complete_rows(may), threshold_value(may))
    return weighted.select("location_id", "record_date", *FEATURES, F.col(TARGET).alias("et0"), "weight")


def standardized_features(complete: DataFrame) -> DataFrame:
    """Adds ``z_<feature>`` = (x - mean) / sample std, or 0 when the std is 0 or undefined."""
    stats = complete.agg(
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES],
        *[F.stddev_samp(f).alias(f"s_{f}") for f in FEATURES],
    )
    out = complete
    for f in FEATURES:
        mean = stats.select(f"m_{f}").scalar()
        std = stats.select(f"s_{f}").scalar()
        z = F.when(std.isNotNull() & (std != 0), (F.col(f) - mean) / std).otherwise(F.lit(0.0))
        out = out.withColumn(f"z_{f}", z)
    return out


def may_feature_standardization(may: DataFrame) -> DataFrame:
    """Complete May rows with the three features standardized."""
    z = standardized_features(complete_rows(may))
    return z.select("location_id", "record_date", *[f"z_{f}" for f in FEATURES])


def split_side(seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """'train' or 'test' from a hash of (location_id, record_date, seed).

    The side depends only on the row's site and day, so it is the same for
    every run, row order and partitioning, and repeats of a site-day share it.
    """
    bucket = F.pmod(F.xxhash64("location_id", "record_date", F.lit(seed)), F.lit(10_000))
    return F.when(bucket < int(round(train_fraction * 10_000)), F.lit("train")).otherwise(F.lit("test"))


def may_train_test_split(may: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Complete May rows with their side of the repeatable 80/20 split."""
    return complete_rows(may).select("location_id", "record_date", "ingested_at", split_side(seed).alias("side"))


def round_prediction(c: str = "prediction") -> Column:
    return round_half_up(c, 2)
