"""Curves and distributions fitted to each site's own record."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetrics.plans.series import current_measure

EULER = 0.5772156649
YEAR_DAYS = 365.25
COSTS_TIE = 1e-9


def extreme_rain_return_levels(obs: DataFrame, periods=(10, 50, 100), least_days: int = 330) -> DataFrame:
    """Per site, the daily depth to expect once in each of ``periods`` years.

    A Gumbel distribution is fitted by L-moments to the largest daily depths of all years with
    values on at least ``least_days`` days.  Sites with fewer than two such years have no row.
    """
    daily = current_measure(obs, "precipitation_sum")
    years = daily.groupBy("location_id", "year").agg(F.count("precipitation_sum").alias("_days"), F.max("precipitation_sum").alias("_x"))
    years = years.where(F.col("_days") >= least_days)
    # One row per site and year, so the window stays small.
    place = F.row_number().over(Window.partitionBy("location_id").orderBy("_x")) - 1
    moments = years.withColumn("_place", place).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("years"), F.avg("_x").alias("_m"), F.avg(F.col("_x") * F.col("_place")).alias("_ranked")
    ).where("years >= 2")
    scale = (2 * F.col("_ranked") / (F.col("years") - 1) - F.col("_m")) / math.log(2)
    fitted = moments.withColumn("_scale", F.greatest(scale, F.lit(0.0)))
    levels = F.explode(F.array(*[F.struct(F.lit(t).alias("return_period"), F.lit(-math.log(-math.log(1 - 1 / t))).alias("_y")) for t in periods]))
    return fitted.select("*", levels.alias("_t")).select(
        "location_id", "_t.return_period", "years",
        (F.col("_m") - EULER * F.col("_scale") + F.col("_scale") * F.col("_t._y")).alias("level_mm"),
    )


def seasonal_cycle_by_site(obs: DataFrame) -> DataFrame:
    """Per site, the yearly temperature curve with the least squared differences from all its days.

    The curve is ``mean_temperature + amplitude cos(2 pi (t - warmest_day) / 365.25)`` for day t
    of the year.  Only sites with values in all twelve calendar months have a row.
    """
    daily = current_measure(obs, "temperature_2m_mean").where(F.col("temperature_2m_mean").isNotNull())
    angle = 2 * math.pi * F.dayofyear("record_date") / YEAR_DAYS
    terms = daily.select("location_id", F.month("record_date").alias("month"), F.cos(angle).alias("c"), F.sin(angle).alias("s"), F.col("temperature_2m_mean").alias("y"))
    pairs = [("c", "c"), ("c", "s"), ("s", "s"), ("c", "y"), ("s", "y")]
    sums = terms.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("days"), F.count_distinct("month").alias("_months"),
        *[F.avg(x).alias(f"_{x}") for x in "csy"], *[F.covar_pop(x, y).alias(f"_{x}{y}") for x, y in pairs],
    ).where("_months = 12")
    # The normal equations of two centred terms, solved by Cramer's rule.
    cc, cs, ss, cy, sy = (F.col(f"_{x}{y}") for x, y in pairs)
    fitted = sums.withColumns({"_a": (cy * ss - sy * cs) / (cc * ss - cs * cs), "_b": (sy * cc - cy * cs) / (cc * ss - cs * cs)})
    amplitude = F.hypot("_a", "_b")
    swings = amplitude >= 1e-6
    day = F.pmod(F.atan2("_b", "_a") * YEAR_DAYS / (2 * math.pi), F.lit(YEAR_DAYS))
    return fitted.select(
        "location_id", "days", (F.col("_y") - F.col("_a") * F.col("_c") - F.col("_b") * F.col("_s")).alias("mean_temperature"),
        F.when(swings, amplitude).otherwise(0.0).alias("amplitude"),
        # A tiny negative angle may round up to a whole year.
        F.when(swings, F.when(day < YEAR_DAYS, day).otherwise(0.0)).alias("warmest_day"),
    )


def steady_periods(values: np.ndarray, least: int) -> list[int]:
    """Where the periods of a series start, for the least squared deviations plus a price per change.

    Periods have at least ``least`` values.  The price is 2 v ln(n), with v the noise seen
    between neighbouring values.  Of equal costs the one with the fewest periods counts.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    price = np.square(np.diff(values)).sum() / (n - 1) * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None, :]
    length = end - start
    spread = squares[end] - squares[start] - np.square(sums[end] - sums[start]) / np.maximum(length, 1)
    spread = np.where(length >= least, np.maximum(spread, 0), np.inf)
    # best[j] is the least spread of the first j values in the periods so far.
    best, cuts, costs = spread[0], [], [spread[0][n]]
    while (len(cuts) + 2) * least <= n:
        through = best[:, None] + spread
        cuts.append(through.argmin(axis=0))
        best = through.min(axis=0)
        costs.append(best[n] + price * len(cuts))
    changes = next(k for k, cost in enumerate(costs) if cost <= min(costs) + COSTS_TIE)
    starts = [n]
    for cut in reversed(cuts[:changes]):
        starts.append(int(cut[starts[-1]]))
    return [0, *starts[:0:-1]]


def temperature_change_points(obs: DataFrame, least_months: int = 12) -> DataFrame:
    """Each site's record in periods of steady temperature, with the shift from one to the next.

    A month counts by how far its mean is from the average of the site's same calendar months.
    """
    daily = current_measure(obs, "temperature_2m_mean").where(F.col("temperature_2m_mean").isNotNull())
    months = daily.groupBy("location_id", F.trunc("record_date", "month").alias("start_month")).agg(F.avg("temperature_2m_mean").alias("_mean"))
    usual = F.avg("_mean").over(Window.partitionBy("location_id", F.month("start_month")))
    anomalies = months.select("location_id", "start_month", (F.col("_mean") - usual).alias("anomaly"))

    def split(site: pd.DataFrame) -> pd.DataFrame:
        site = site.sort_values("start_month").reset_index(drop=True)
        starts = steady_periods(site["anomaly"].to_numpy(), least_months)
        groups = [site.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(site)])]
        means = pd.Series([g["anomaly"].mean() for g in groups])
        return pd.DataFrame({
            "location_id": site["location_id"].iloc[0], "start_month": [g["start_month"].iloc[0] for g in groups],
            "months": [len(g) for g in groups], "mean_anomaly": means.round(6) + 0.0, "shift": means.diff().round(6) + 0.0,
        })

    # One row per site and month comes to a task at a time.
    found = anomalies.groupBy("location_id").applyInPandas(split, "location_id long, start_month date, months long, mean_anomaly double, shift double")
    return found.withColumn("shift", F.nanvl("shift", F.lit(None)))
