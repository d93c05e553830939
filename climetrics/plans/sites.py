"""Analyses that compare sites with each other: gap filling from neighbours and climate zones."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetrics.functions.rounding import EXACT_SUM
from climetrics.operators.cleaning import typed_observations
from climetrics.plans.series import current_measure

EARTH_RADIUS_KM = 6371.0
ZONE_MEASURES = {
    "temperature_2m_mean": "mean_temperature",
    "precipitation_sum": "mean_precipitation_mm",
    "et0_fao_evapotranspiration": "mean_et0",
}
ZONE_STARTS = 16
SITES_PER_PARTITION = 100_000


def site_positions(sites: DataFrame) -> DataFrame:
    """One position per site: its smallest (latitude, longitude) pair without a missing part."""
    known = sites.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    place = known.groupBy("location_id").agg(F.min(F.struct("latitude", "longitude")).alias("_p"))
    return place.select("location_id", "_p.latitude", "_p.longitude")


def _great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half_lat, half_lon = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def site_neighbours(positions: DataFrame, within_km: float) -> DataFrame:
    """Pairs of sites up to ``within_km`` apart: ``location_id``, ``neighbour_id`` and ``km``.

    Space is cut into cubes with edges of that length, so a site meets only the
    sites of its own and the adjoining cubes.  This also holds at the poles and
    across the date line.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    cubes = positions.withColumns({name: F.floor(v * EARTH_RADIUS_KM / within_km) for name, v in axes.items()})
    around = cubes.select(F.col("location_id").alias("neighbour_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *axes)
    for name in axes:
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    km = _great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    pairs = cubes.join(around, list(axes)).where("location_id <> neighbour_id")
    return pairs.select("location_id", "neighbour_id", km.alias("km")).where(F.col("km") <= within_km)


def gap_filled_precipitation(obs: DataFrame, sites: DataFrame, within_km: float = 50.0) -> DataFrame:
    """A precipitation depth for every calendar day of each site's active period.

    A day without a value takes the mean of the values observed that day at sites
    up to ``within_km`` away, weighted by the inverse square of the distance (at least
    1 km).  ``source`` says whether a depth is observed, estimated or missing.
    """
    positions = site_positions(sites)
    daily = current_measure(obs, "precipitation_sum").drop("year", "ingested_at")
    daily = daily.join(positions.select("location_id"), "location_id", "left_semi")
    active = daily.groupBy("location_id").agg(F.min("record_date").alias("_first"), F.max("record_date").alias("_last"))
    days = active.select("location_id", F.explode(F.sequence("_first", "_last")).alias("record_date"))
    observed = daily.where(F.col("precipitation_sum").isNotNull())
    series = days.join(observed, ["location_id", "record_date"], "left")

    # Only days without a value meet the neighbours.
    gaps = series.where(F.col("precipitation_sum").isNull()).select("location_id", "record_date")
    values = observed.select(F.col("location_id").alias("neighbour_id"), "record_date", F.col("precipitation_sum").alias("_mm"))
    near = gaps.join(site_neighbours(positions, within_km), "location_id").join(values, ["neighbour_id", "record_date"])
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), F.lit(2.0))
    estimates = near.groupBy("location_id", "record_date").agg(
        (F.sum(weight * F.col("_mm")) / F.sum(weight)).alias("_estimate"), F.count(F.lit(1)).cast("int").alias("_sites")
    )
    return series.join(estimates, ["location_id", "record_date"], "left").select(
        "location_id",
        "record_date",
        F.coalesce("precipitation_sum", "_estimate").alias("precipitation_mm"),
        F.when(F.col("precipitation_sum").isNotNull(), "observed")
        .when(F.col("_sites").isNotNull(), "estimated")
        .otherwise("missing")
        .alias("source"),
        F.coalesce("_sites", F.lit(0)).alias("neighbours"),
    )


def site_climate_means(obs: DataFrame) -> DataFrame:
    """Per site, the long-run daily means of temperature, precipitation and ET0 (sites with all three)."""
    typed = typed_observations(obs, list(ZONE_MEASURES))
    # Each measure settles ties between rows of one arrival time on its own.
    latest = typed.groupBy("location_id", "record_date").agg(
        *[F.max(F.struct("ingested_at", m)).getField(m).alias(m) for m in ZONE_MEASURES]
    )
    means = latest.groupBy("location_id").agg(
        *[(F.sum(F.col(m).cast(EXACT_SUM)).cast("double") / F.count(m)).alias(name) for m, name in ZONE_MEASURES.items()]
    )
    return means.dropna(subset=list(ZONE_MEASURES.values()))


def site_climate_zones(obs: DataFrame, zones: int = 3) -> DataFrame:
    """Groups sites into climate zones by their long-run means; zone 1 is the wettest.

    The means are standardized and clustered by k-means from ``ZONE_STARTS`` starts,
    of which the one with the smallest squared distances counts.  Rows are laid out
    by site id, so their order and partitioning in the feed don't change the zones.
    """
    names = list(ZONE_MEASURES.values())
    means = site_climate_means(obs).persist()
    stats = means.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"avg_{c}") for c in names],
        *[F.stddev_samp(c).alias(f"sd_{c}") for c in names],
    ).first()
    if stats["n"] == 0:
        return means.withColumn("zone", F.lit(None).cast("int"))

    def standardized(c: str) -> Column:
        sd = stats[f"sd_{c}"]
        # Rounding hides the noise of sums that were added in another order.
        return F.round((F.col(c) - stats[f"avg_{c}"]) / sd, 9) if sd and sd > 1e-12 else F.lit(0.0)

    scaled = means.select("*", *[standardized(c).alias(f"_{c}") for c in names])
    points = VectorAssembler(inputCols=[f"_{c}" for c in names], outputCol="_point").transform(scaled)
    parts = -(-stats["n"] // SITES_PER_PARTITION)
    points = points.repartition(parts, "location_id").sortWithinPartitions("location_id").persist()

    # Sites with fewer different climates than zones fill only the first zones.
    zones = min(zones, points.select(*[f"_{c}" for c in names]).distinct().limit(zones).count())

    def fit(seed: int):
        clustering = KMeans(k=zones, seed=seed, initSteps=5, featuresCol="_point", predictionCol="_cluster", maxIter=100, tol=1e-9)
        return clustering.fit(points)

    if zones == 1:
        clustered = points.withColumn("_cluster", F.lit(0))
    else:
        with ThreadPoolExecutor(8) as pool:
            models = list(pool.map(fit, range(ZONE_STARTS)))
        best = min(models, key=lambda m: round(m.summary.trainingCost, 6))
        clustered = best.transform(points)
    wettest = clustered.groupBy("_cluster").agg(F.avg("mean_precipitation_mm").alias("mm")).collect()
    order = [r["_cluster"] for r in sorted(wettest, key=lambda r: (-r["mm"], r["_cluster"]))]
    zone = F.array_position(F.array(*map(F.lit, order)), F.col("_cluster")).cast("int")
    return clustered.select("location_id", *names, zone.alias("zone"))
