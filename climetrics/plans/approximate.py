"""Approximate distribution summaries per district.

Quantiles come from mergeable sketches: one per site, built map-side, so only a
small sketch per site meets the site list and is merged into its district's.
Counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.operators.cleaning import measure_columns, typed_observations
from climetrics.operators.districts import with_district

# A sketch of this size has a rank error of about 0.2%.
SKETCH_SIZE = 1600


def _district_quantiles(rows: DataFrame, sites: DataFrame, keys: list[str], measure: str, ranks: dict[str, float]) -> DataFrame:
    """Per district and ``keys``: the number of values and their approximate quantiles."""
    per_site = rows.where(F.col(measure).isNotNull()).groupBy("location_id", *keys).agg(
        F.count(measure).alias("n"), F.kll_sketch_agg_double(measure, SKETCH_SIZE).alias("_sketch")
    )
    merged = with_district(per_site, sites).groupBy("district", *keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("_sketch", SKETCH_SIZE).alias("_sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_double("_sketch", F.lit(p)).alias(name) for name, p in ranks.items()]
    return merged.select("district", *keys, "n", *quantiles)


def approximate_et0_quartiles_by_district(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district: the number of ET0 values and their approximate quartiles."""
    et0 = "et0_fao_evapotranspiration"
    return _district_quantiles(measure_columns(obs, [et0]), sites, [], et0, {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def approximate_reporting_sites(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and year: distinct reporting sites and the row count.

    Rows are first counted per site and year (combined map-side).  That leaves one
    row per site-year, so counting these rows is exact and needs no sketch.
    """
    per_site = typed_observations(obs, []).groupBy("location_id", "year").agg(F.count(F.lit(1)).alias("_rows"))
    return with_district(per_site, sites).groupBy("district", "year").agg(
        F.count(F.lit(1)).alias("approx_sites"),
        F.sum("_rows").alias("row_count"),
    )


def approximate_precipitation_p95_by_district_month(obs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per district and calendar month: the approximate 95th percentile of daily depth."""
    rows = typed_observations(obs, ["precipitation_sum"])
    return _district_quantiles(rows, sites, ["month"], "precipitation_sum", {"p95": 0.95})
