"""The current-observation table: the latest-arrived version of each site-day.

``current_observations`` states the table over a whole feed.  ``merge_load``
keeps a persistent table up to date one load at a time:

* the load is reduced to one row per site-day (latest arrival wins, ties
  broken by the row's values so the choice never depends on row order) with
  a count of the rows it delivered;
* only the months the load touches are read back, combined with the load
  by the same rule and rewritten with dynamic partition overwrite, so the
  cost follows the load, not the table;
* each row keeps, per load id, how many rows that load delivered for its
  site-day (``load_versions``); ``versions`` is their sum.  Merging a load
  again replaces its own entry instead of adding to it, so a merge that is
  repeated - after a failure between the data rewrite and the load log, or
  by a replayed stream batch - changes nothing;
* merged load ids are also recorded in a log beside the data, so a load that
  is already merged is skipped without reading the table.

Because the combine rule is a maximum plus a per-load count, merging loads
in any order gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.operators.cleaning import typed_observations
from climetrics.operators.versions import current_rows
from climetrics.schemas import MEASURES
from climetrics.session import checkpoint_root

KEY = ["location_id", "record_date"]
PAYLOAD = ["weather_code", *MEASURES]
CURRENT_COLUMNS = [*KEY, *PAYLOAD, "ingested_at", "versions"]
LOAD_LOG = "_loads"
# The table is partitioned by the year and month of the day, so a load
# rewrites only the months it touches.
PARTITIONS = ["year", "month"]


def current_observations(obs: DataFrame) -> DataFrame:
    """One row per site and usable day: the latest-arrived row and the number of rows delivered."""
    typed = typed_observations(obs)
    cur = current_rows(typed, tie_breakers=[], payload=PAYLOAD, versions="versions")
    return cur.select(*CURRENT_COLUMNS)


def combine_current(parts: DataFrame) -> DataFrame:
    """Reduces several current rows of a site-day to one; per-load version counts are merged by load id."""
    best = F.max(F.struct("ingested_at", *PAYLOAD)).alias("_current")
    entries = F.array_distinct(F.flatten(F.collect_list(F.map_entries("load_versions")))).alias("_entries")
    out = parts.groupBy(*KEY).agg(best, entries)
    load_versions = F.map_from_entries("_entries")
    return out.select(
        *KEY,
        *[F.col("_current").getField(c).alias(c) for c in PAYLOAD],
        F.col("_current.ingested_at").alias("ingested_at"),
        _total_versions(load_versions).alias("versions"),
        load_versions.alias("load_versions"),
    )


def _total_versions(load_versions):
    return F.aggregate(F.map_values(load_versions), F.lit(0), lambda acc, n: acc + n).cast("int")


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def load_already_merged(spark: SparkSession, table_dir: str, load_id: str) -> bool:
    """True when ``load_id`` is recorded in the table's load log."""
    log = _read_or_none(spark, f"{table_dir}/{LOAD_LOG}", "load_id string")
    if log is None:
        return False
    return log.where(F.col("load_id") == load_id).limit(1).count() > 0


def merge_load(spark: SparkSession, table_dir: str, load: DataFrame, load_id: str) -> bool:
    """Merges a load of raw feed rows into the current table at ``table_dir``.

    Returns False (and changes nothing) when the load id was merged before.
    The merged partitions are checkpointed before they are written back, so
    the rewrite never reads the files it replaces.
    """
    if load_already_merged(spark, table_dir, load_id):
        return False
    checkpoint_root(spark)
    updates = (
        current_observations(load)
        .withColumn("load_versions", F.create_map(F.lit(load_id), F.col("versions")))
        .withColumn("year", F.year("record_date"))
        .withColumn("month", F.month("record_date"))
    )
    existing = _read_or_none(spark, table_dir)
    if existing is not None:
        # The load's current rows are needed twice: for the months they touch and for the merge.
        updates = updates.persist()
        try:
            touched = updates.select(*PARTITIONS).distinct()
            existing = existing.join(touched, PARTITIONS, "left_semi").select(*updates.columns)
            merged = (
                combine_current(updates.unionByName(existing))
                .withColumn("year", F.year("record_date"))
                .withColumn("month", F.month("record_date"))
            )
            merged = merged.checkpoint(eager=True)
        finally:
            updates.unpersist()
    else:
        merged = updates
    (
        merged.hint("rebalance", *map(F.col, PARTITIONS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(table_dir)
    )
    spark.createDataFrame([(load_id,)], "load_id string").write.mode("append").parquet(
        f"{table_dir}/{LOAD_LOG}"
    )
    return True


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table's rows, in the columns of ``current_observations``."""
    return spark.read.parquet(table_dir).select(*CURRENT_COLUMNS)
