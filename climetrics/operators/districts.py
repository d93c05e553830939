"""One district per site, so joins to the site list never multiply facts.

The site list is dirty: a site may be listed twice, with an exact copy or
with another district name, and names differ in case and surrounding
blanks.  A site's district is the smallest (by code point) of its names
after trimming and lower-casing; blank and NULL names are ignored.

The lookup is an aggregate of the site list keyed by ``location_id``; the
join to the facts is an equi-join on that key.  Spark broadcasts the lookup
only while its planned size stays under ``spark.sql.autoBroadcastJoinThreshold``
(and adaptive execution re-checks the real size at run time); beyond that it
falls back to a shuffled join, whose skewed partitions adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_name(c="city_name") -> Column:
    """Trimmed, lower-cased district name; NULL when blank."""
    col = F.col(c) if isinstance(c, str) else c
    name = F.lower(F.trim(col))
    return F.when(name != "", name)


def site_district_lookup(sites: DataFrame) -> DataFrame:
    """location_id, district, name_count, listings - one row per site with a name."""
    return (
        sites.select("location_id", normalized_name("city_name").alias("name"))
        .groupBy("location_id")
        .agg(
            F.min("name").alias("district"),
            F.count_distinct("name").cast("int").alias("name_count"),
            F.count(F.lit(1)).cast("int").alias("listings"),
        )
        .where(F.col("district").isNotNull())
    )


def conflicting_site_names(sites: DataFrame) -> DataFrame:
    """Sites listed under two or more distinct normalized names."""
    return (
        sites.select("location_id", normalized_name("city_name").alias("name"))
        .groupBy("location_id")
        .agg(
            F.array_sort(F.collect_set("name")).alias("names"),
            F.count(F.lit(1)).cast("int").alias("listings"),
        )
        .where(F.size("names") >= 2)
    )


def with_district(facts: DataFrame, sites: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``district`` to each fact row from its site's lookup entry.

    ``how="inner"`` drops rows of unlisted sites and sites without a name;
    ``how="left"`` keeps them with a NULL district.
    """
    lookup = site_district_lookup(sites).select("location_id", "district")
    return facts.join(lookup, "location_id", how)


def listed_site_ids(sites: DataFrame) -> DataFrame:
    """Distinct ids of the site list (any listing counts, blank names included)."""
    return sites.select("location_id").distinct()
