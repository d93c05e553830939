"""Releases the lines of landing files once their landing notice has come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climetrics.session import checkpoint_root
from climetrics.streaming.jobs import _start
from climetrics.streaming.tables import append_new, read_table

LINE = ["file_name", "line_no"]
BUCKETS = 16
ROWS = "file_name string, line_no long, line string, landed_at timestamp, bucket int"


def _table(spark: SparkSession, path: str) -> DataFrame:
    """A table of ``ROWS``, empty where nothing was written yet."""
    found = read_table(spark, path)
    return spark.createDataFrame([], ROWS) if found is None else found


def start_landed_lines(lines: DataFrame, notices: DataFrame, folder: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Joins a stream of landing lines with one of landing notices, whichever comes first.

    Both streams run as one query.  ``folder`` gets the tables ``notices``, ``waiting`` (lines
    that came before their notice) and ``released``.  All of them only take rows with
    new keys, so lines or notices that come again, or a replayed batch, add nothing.
    """
    both = lines.select(*LINE, "line", F.lit(None).cast("timestamp").alias("landed_at")).unionByName(
        notices.select("file_name", "landed_at"), allowMissingColumns=True
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        batch = batch.withColumn("bucket", F.pmod(F.hash("file_name"), F.lit(BUCKETS))).persist()
        try:
            news = batch.where("line_no is null").groupBy("bucket", "file_name").agg(F.min("landed_at").alias("landed_at"))
            append_new(spark, f"{folder}/notices", news, ["bucket", "file_name"], partition_by="bucket")
            known = _table(spark, f"{folder}/notices").select("bucket", "file_name", "landed_at")
            arrived = batch.where("line_no is not null").drop("landed_at").dropDuplicates(LINE)
            waiting = _table(spark, f"{folder}/waiting").select(*arrived.columns)
            freed = waiting.join(news.select("bucket", "file_name"), ["bucket", "file_name"], "left_semi")
            released = arrived.unionByName(freed).dropDuplicates(LINE).join(known, ["bucket", "file_name"])
            append_new(spark, f"{folder}/released", released, ["bucket", *LINE], partition_by="bucket")
            held = arrived.join(known, ["bucket", "file_name"], "left_anti")
            append_new(spark, f"{folder}/waiting", held, ["bucket", *LINE], partition_by="bucket")
        finally:
            batch.unpersist()

    return _start(both, handle, checkpoint_dir, trigger=trigger)


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The released lines with the time at which their file landed."""
    return _table(spark, f"{folder}/released").select(*LINE, "line", "landed_at")


def unmatched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of which only one part has come: ``file_name`` and what is ``missing`` (notice or lines)."""
    notices, waiting, released = (_table(spark, f"{folder}/{t}").select("file_name").distinct() for t in ("notices", "waiting", "released"))
    lacking = waiting.join(notices, "file_name", "left_anti").withColumn("missing", F.lit("notice"))
    return lacking.unionByName(notices.join(released, "file_name", "left_anti").withColumn("missing", F.lit("lines")))
