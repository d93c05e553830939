"""Alerts for sites that have stopped sending.

A site's arrivals are kept as runs: stretches of time without a gap longer than the limit.  Runs
of different batches can be joined in any order, so neither the size of the batches nor a
batch that is replayed or comes late changes what is known in the end.  A silence is the gap between two
runs, or the time since the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climetrics.session import checkpoint_root
from climetrics.streaming.jobs import _start
from climetrics.streaming.tables import append_new, read_table, upsert_rows

HOUR_MICROS = 3_600_000_000
SITE = ["bucket", "location_id"]
# Parts of the table of runs, so that a batch rewrites only those of its sites.
BUCKETS = 16


def _gap(earlier: Column, later: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def joined_runs(runs: DataFrame, hours: int) -> DataFrame:
    """Runs (``first``, ``last``) of each site, joined where at most ``hours`` lie in between."""
    site = Window.partitionBy(*SITE).orderBy("first", "last")
    reached = F.max("last").over(site.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("_new", (reached.isNull() | (_gap(reached, F.col("first")) > hours * HOUR_MICROS)).cast("int"))
    numbered = marked.withColumn("_run", F.sum("_new").over(site.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*SITE, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def silences(runs: DataFrame, hours: int) -> DataFrame:
    """Every silence so far: ``last_arrival``, ``alert_at`` and ``resumed_at`` (null while it lasts).

    Time runs to the latest arrival of all sites.
    """
    after = runs.withColumn("resumed_at", F.lead("first").over(Window.partitionBy(*SITE).orderBy("first")))
    now = runs.agg(F.max("last").alias("_now"))
    over = F.col("resumed_at").isNotNull() | (_gap(F.col("last"), F.col("_now")) > hours * HOUR_MICROS)
    # The clock is a single row.
    return after.join(F.broadcast(now)).where(over).select(
        *SITE, F.col("last").alias("last_arrival"), F.timestamp_micros(F.unix_micros("last") + hours * HOUR_MICROS).alias("alert_at"), "resumed_at"
    )


def start_silent_site_alerts(
    stream: DataFrame, table_dir: str, alerts_dir: str, checkpoint_dir: str, hours: int = 168, trigger=None
) -> StreamingQuery:
    """Watches the feed and raises one alert per site and silence of more than ``hours``.

    Any row shows that its site is alive.  ``alerts_dir`` gets each alert once, in the first
    batch whose clock shows the silence, so while the site may still be silent.  ``table_dir``
    holds the runs of arrivals that ``read_silences`` reads.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        rows = batch.select(F.pmod(F.hash("location_id"), F.lit(BUCKETS)).alias("bucket"), "location_id", "ingested_at")
        # One row per site and hour is left before a site's rows come together, however often it sends.
        hour = F.floor(F.unix_micros("ingested_at") / HOUR_MICROS).alias("_hour")
        runs = rows.groupBy(*SITE, hour).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")).drop("_hour")
        existing = read_table(spark, table_dir)
        if existing is not None:
            known = existing.join(runs.select(*SITE).distinct(), SITE, "left_semi").select(*runs.columns)
            runs = runs.unionByName(known)
        upsert_rows(spark, table_dir, joined_runs(runs, hours).checkpoint(), SITE, partition_by="bucket")
        raised = silences(spark.read.parquet(table_dir), hours).drop("resumed_at")
        append_new(spark, alerts_dir, raised, [*SITE, "last_arrival"], partition_by="bucket")

    return _start(stream, handle, checkpoint_dir, trigger=trigger)


def read_silences(spark: SparkSession, table_dir: str, hours: int = 168) -> DataFrame:
    """All silences up to the latest arrival, with the time at which the site sent again."""
    return silences(spark.read.parquet(table_dir), hours).drop("bucket")
