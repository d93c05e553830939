"""Water in the soil of each site, followed from day to day.

The soil holds a limited depth of water.  Rain fills it, evapotranspiration empties it,
and what would go beyond either limit is lost.  So each day needs the day before, and a
site's days are worked through in order, in pandas.  A task holds one small row per day of
one site at a time, however often the feed sent that day.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.operators.cleaning import typed_observations

RAIN, ET0 = "precipitation_sum", "et0_fao_evapotranspiration"
# Sums of decimal depths are off by far less than this.
TOLERANCE_MM = 1e-6


def soil_water_by_site_season(obs: DataFrame, capacity: float = 100.0, dry_below: float = 50.0) -> DataFrame:
    """Per site, year and growing season: days, days that end with dry soil, and the least water at a day's end.

    The soil is full before a site's first day.  A day without a row, or without rain or
    evapotranspiration in its latest row, leaves the water as it is.  Water carries over
    between seasons.  Dry days are those on which crops would need irrigation.
    """
    typed = typed_observations(obs, [RAIN, ET0])
    latest = [F.max(F.struct("ingested_at", c))[c].alias(c) for c in (RAIN, ET0)]
    daily = typed.groupBy("location_id", F.unix_date("record_date").alias("day")).agg(*latest)

    def seasons(site: pd.DataFrame) -> pd.DataFrame:
        first = site["day"].min()
        rain, loss = np.zeros((2, site["day"].max() - first + 1))
        known = site.dropna()
        rain[known["day"] - first], loss[known["day"] - first] = known[RAIN], known[ET0]
        levels = accumulate(zip(rain, loss), lambda water, day: min(capacity, max(0.0, water + day[0] - day[1])), initial=capacity)
        water = np.fromiter(levels, float, len(rain) + 1)[1:]
        months = (np.datetime64("1970-01-01") + np.arange(first, first + len(rain))).astype("datetime64[M]").astype(int)
        table = pd.DataFrame({"year": 1970 + months // 12, "season": np.where((months % 12 >= 3) & (months % 12 <= 7), "Apr-Aug", "Sep-Mar"), "water": water})
        table["dry"] = table["water"] < dry_below - TOLERANCE_MM
        out = table.groupby(["year", "season"], as_index=False).agg(days=("water", "size"), dry_days=("dry", "sum"), lowest_mm=("water", "min"))
        out.insert(0, "location_id", site["location_id"].iloc[0])
        return out

    schema = "location_id long, year int, season string, days long, dry_days long, lowest_mm double"
    return daily.groupBy("location_id").applyInPandas(seasons, schema).withColumn("lowest_mm", F.round("lowest_mm", 6))
