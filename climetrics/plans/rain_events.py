"""Rain that falls at several places together: storms, and districts that are wet on the same days."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.operators.components import connected_components
from climetrics.operators.districts import with_district
from climetrics.operators.quantiles import lower_quantile
from climetrics.plans.series import current_measure
from climetrics.plans.sites import site_neighbours, site_positions

# Site-days are numbered by site and day; days of four-digit years stay below 2^22.
_FIRST_DAY = 719_162
_DAYS = 1 << 22


def storm_events(obs: DataFrame, sites: DataFrame, least_mm: float = 100.0, within_km: float = 25.0) -> DataFrame:
    """Very wet site-days, joined into storms across near sites and following days.

    Site-days with at least ``least_mm`` belong together if their days differ by one at most and
    their sites by ``within_km``, and so do all that are linked through others.  Sites
    without a position take no part.
    """
    positions = site_positions(sites)
    wet = (
        current_measure(obs, "precipitation_sum")
        .where(F.col("precipitation_sum") >= least_mm)
        .join(positions.select("location_id"), "location_id", "left_semi")
        .select("location_id", "record_date", F.col("precipitation_sum").alias("mm"), (F.unix_date("record_date") + _FIRST_DAY).cast("long").alias("day"))
        .withColumn("node", F.col("location_id") * _DAYS + F.col("day"))
    )
    near = site_neighbours(positions, within_km).select("location_id", "neighbour_id")
    near = near.unionByName(positions.select("location_id", F.col("location_id").alias("neighbour_id")))
    # Links to the same and the next day are enough, as every site is its neighbours' neighbour.
    reach = wet.join(near, "location_id").select(F.col("node").alias("a"), "neighbour_id", F.explode(F.array("day", F.col("day") + 1)).alias("day"))
    others = wet.select(F.col("location_id").alias("neighbour_id"), "day", F.col("node").alias("b"))
    storms = connected_components(reach.join(others, ["neighbour_id", "day"]).select("a", "b"))
    grouped = wet.join(storms, "node", "left").groupBy(F.coalesce("component", "node").alias("_storm")).agg(
        F.min(F.struct("record_date", "location_id")).alias("_first"),
        F.max("record_date").alias("end_date"),
        F.count_distinct("location_id").alias("sites"),
        F.count(F.lit(1)).alias("site_days"),
        F.max("mm").alias("peak_mm"),
    )
    return grouped.select(F.col("_first.record_date").alias("start_date"), "_first.location_id", "end_date", "sites", "site_days", "peak_mm")


def heavy_rain_days(obs: DataFrame, sites: DataFrame, quantile: float = 0.9) -> DataFrame:
    """``district``, ``record_date`` and whether its mean depth is above its own ``quantile`` (``heavy``)."""
    daily = current_measure(obs, "precipitation_sum").where(F.col("precipitation_sum").isNotNull())
    depths = with_district(daily, sites).groupBy("district", "record_date").agg(F.round(F.avg("precipitation_sum"), 6).alias("mm"))
    limits = depths.groupBy("district").agg(lower_quantile("mm", quantile).alias("_limit"))
    return depths.join(limits, "district").select("district", "record_date", (F.col("mm") > F.col("_limit")).alias("heavy"))


def districts_wet_together(obs: DataFrame, sites: DataFrame, least_days: int = 10) -> DataFrame:
    """Sets of districts with heavy rain in all of them on at least ``least_days`` common days.

    ``lift`` says how many times as often that is as it would be if the districts' heavy days
    had nothing to do with each other.
    """
    rain = heavy_rain_days(obs, sites).persist()
    days = rain.select("record_date").distinct().count()
    baskets = rain.where("heavy").groupBy("record_date").agg(F.collect_list("district").alias("items")).persist()
    # Half a day less, so that rounding the share can't ask for one day more.
    support = min(1.0, (least_days - 0.5) / max(baskets.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= least_days).persist()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("district"), F.col("freq").alias("_own"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("districts"), F.col("freq").alias("days"))
    shares = sets.select("districts", "days", F.explode("districts").alias("district")).join(single, "district")
    product = F.aggregate(F.array_sort(F.collect_list("_own")), F.lit(1.0), lambda total, own: total * own / days)
    together = shares.groupBy("districts", "days").agg(product.alias("_expected"))
    return together.select("districts", "days", (F.col("days") / days / F.col("_expected")).alias("lift"))
