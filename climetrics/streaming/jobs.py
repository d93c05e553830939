"""The streaming jobs.

Every ``start_*`` function takes a streaming DataFrame (see ``sources``),
output folders and a checkpoint folder, and starts the query.  By default
the trigger is available-now: the query processes everything that has
arrived, in micro-batches, and stops; a later start resumes from the
checkpoint.  Pass ``trigger={"processingTime": "1 minute"}`` for a
continuously running job.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climetrics.functions.dates import usable_date
from climetrics.functions.measures import nan_to_null
from climetrics.operators.cleaning import typed_observations
from climetrics.plans.current import merge_load
from climetrics.schemas import MEASURES
from climetrics.session import checkpoint_root
from climetrics.sources import landing
from climetrics.streaming.tables import append_new, read_table, upsert_rows

MONTH_KEY = ["location_id", "year", "month"]
DAY_KEY = ["location_id", "record_date"]
ARRIVAL_CLOCK = "_arrival_clock"


def _utc_year(micros: int) -> int:
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=micros)).year


def _start(df: DataFrame, handler, checkpoint_dir: str, output_mode: str = "append", trigger=None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (
        df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


# --- Current observations -----------------------------------------------------------


def start_current_observations(stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Upserts each micro-batch of raw feed rows into the current-observation table.

    The batch id, qualified by the checkpoint folder, is the load id of the
    table's load log, so a replayed batch is skipped.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_load(batch.sparkSession, table_dir, batch, load_id=f"{checkpoint_dir}#{batch_id}")

    return _start(stream, upsert, checkpoint_dir, trigger=trigger)


# --- Monthly climate summary ----------------------------------------------------------


def monthly_summary_state(stream: DataFrame) -> DataFrame:
    """Running per site-month row count, precipitation-hour total and temperature sum."""
    rows = typed_observations(stream, ["temperature_2m_mean", "precipitation_hours"]).dropna(
        subset=["temperature_2m_mean", "precipitation_hours"]
    )
    return rows.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("precipitation_hours").alias("total_precipitation_hours"),
        F.sum("temperature_2m_mean").alias("temperature_sum"),
    )


def start_monthly_climate_summary(stream: DataFrame, table_dir: str, checkpoint_dir: str, trigger=None) -> StreamingQuery:
    """Keeps a per site-month summary table current; a late row updates its month when it arrives.

    The aggregation state lives in the checkpoint; each micro-batch emits the
    complete values of the months it changed (update mode) and they replace
    those months' rows, so replaying a batch writes the same values again.
    """

    def upsert(updates: DataFrame, batch_id: int) -> None:
        checkpoint_root(updates.sparkSession)
        # The upsert uses these rows several times, and each time would update the state again.
        # Spark finds persisted rows of a stream only for the first use in a plan.
        upsert_rows(updates.sparkSession, table_dir, updates.checkpoint(), MONTH_KEY)

    return _start(monthly_summary_state(stream), upsert, checkpoint_dir, output_mode="update", trigger=trigger)


def read_monthly_climate_summary(spark, table_dir: str) -> DataFrame:
    """The summary table with the mean temperature derived from the running sum."""
    table = read_table(spark, table_dir)
    if table is None:
        raise ValueError(f"no monthly summary has been written to {table_dir}")
    return table.select(
        "location_id",
        F.col("year").cast("int").alias("year"),
        "month",
        "row_count",
        "total_precipitation_hours",
        (F.col("temperature_sum") / F.col("row_count")).alias("mean_temperature"),
    )


# --- Monthly totals with a lateness allowance -------------------------------------------


def month_close_micros(date_col: str, allowance_days: int):
    """Microseconds since the epoch at which a day's month closes: next month's first day + allowance."""
    closes = F.date_add(F.add_months(F.trunc(F.col(date_col), "month"), 1), allowance_days)
    return F.unix_date(closes).cast("long") * 86_400_000_000


def lateness_state(stream: DataFrame, allowance_days: int) -> DataFrame:
    """Running per site-month on-time count and total, late count, and the month's close time."""
    rows = typed_observations(stream, ["precipitation_sum"]).withColumn(
        "_close", month_close_micros("record_date", allowance_days)
    )
    on_time = F.unix_micros("ingested_at") < F.col("_close")
    return rows.groupBy(*MONTH_KEY).agg(
        F.count_if(on_time).alias("on_time_rows"),
        F.sum(F.when(on_time, F.col("precipitation_sum"))).alias("total_precipitation_mm"),
        F.count_if(~on_time).alias("late_rows"),
        F.max("_close").alias("close_micros"),
        F.max(F.unix_micros("ingested_at")).alias("last_arrival_micros"),
    )


def start_monthly_totals_with_lateness(
    stream: DataFrame,
    allowance_days: int,
    table_dir: str,
    emitted_dir: str,
    checkpoint_dir: str,
    trigger=None,
) -> StreamingQuery:
    """Monthly on-time precipitation totals per site, closing each month after an allowance.

    A row is on time when it arrives before the first day of the following
    month plus ``allowance_days``; later rows are counted in ``late_rows``
    but never added to the total.  ``table_dir`` holds the running values of
    every month.  ``emitted_dir`` receives each month once, when the arrival
    clock (the latest ``ingested_at`` seen, kept in a small log beside the
    table) passes the month's close time; rows that arrive later only raise
    ``late_rows`` in ``table_dir``.  Each batch looks for newly closed months
    only in recent years and among the months it changed, not in the whole
    table.  A month's rows (one per site) are kept together, so each month is
    written as one file and not as one per task of the aggregation.
    """

    clock_log = f"{table_dir}/{ARRIVAL_CLOCK}"

    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        checkpoint_root(spark)
        # As in the monthly summary, each use of rows that are not checkpointed would update the state again.
        updates = updates.repartition("year", "month").checkpoint()
        log = read_table(spark, clock_log)
        previous = log.agg(F.max("clock_micros")).first()[0] if log is not None else None
        new_table = read_table(spark, table_dir) is None
        upsert_rows(spark, table_dir, updates, MONTH_KEY)
        latest = updates.agg(F.max("last_arrival_micros")).first()[0]
        clock = max(c for c in (latest, previous) if c is not None) if (latest or previous) else None
        if clock is None:
            return
        closed_by_clock = F.col("close_micros") <= clock
        # The updates are the complete rows of the months that this batch changed.
        changed = updates.where(closed_by_clock)
        if new_table:
            candidates = changed
        elif previous is None:
            candidates = read_table(spark, table_dir).where(closed_by_clock)
        else:
            # A month not yet emitted either closed since the previous
            # batch (a recent year) or received rows in this batch.
            first_year = _utc_year(previous) - allowance_days // 365 - 1
            recent = read_table(spark, table_dir).where(
                F.col("year").between(first_year, _utc_year(clock))
                & (F.col("close_micros") > previous)
                & closed_by_clock
            )
            # The emitted months are matched by key, which a row without a site never is:
            # it is emitted when its month closes and not again when it changes.
            changed = changed.where(F.col("location_id").isNotNull())
            candidates = recent.unionByName(changed).dropDuplicates(MONTH_KEY)
        closed = candidates.select(*MONTH_KEY, "on_time_rows", "total_precipitation_mm", "late_rows")
        append_new(spark, emitted_dir, closed, MONTH_KEY)
        spark.createDataFrame([(batch_id, clock)], "batch_id long, clock_micros long").write.mode(
            "append"
        ).parquet(clock_log)

    return _start(lateness_state(stream, allowance_days), handle, checkpoint_dir, output_mode="update", trigger=trigger)


def read_monthly_totals_with_lateness(spark, table_dir: str) -> DataFrame:
    table = read_table(spark, table_dir)
    if table is None:
        raise ValueError(f"no monthly totals have been written to {table_dir}")
    return table.select(
        "location_id",
        F.col("year").cast("int").alias("year"),
        "month",
        "on_time_rows",
        "total_precipitation_mm",
        "late_rows",
    )


# --- Landing ingest ------------------------------------------------------------------------

PROCESSED_FILES = "_files"


def start_landing_ingest(
    stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, trigger=None
) -> StreamingQuery:
    """Parses landing files as they appear; accepted weather rows and rejects are appended.

    A file name already processed adds nothing, and rows are appended by
    (file_name, line_no) only when absent, so a replayed batch changes nothing.
    """

    def handle(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        seen = read_table(spark, f"{table_dir}/{PROCESSED_FILES}")
        if seen is not None:
            lines = lines.join(seen, "file_name", "left_anti")
        # A file delivered twice within one batch counts once.
        lines = lines.dropDuplicates(["file_name", "line_no"])
        checked = landing.checked_lines(lines).persist()
        try:
            rows = landing.weather_rows(checked).withColumn("year", F.year("record_date"))
            append_new(spark, table_dir, rows, ["file_name", "line_no"], partition_by="year")
            rejects = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason")
            append_new(spark, quarantine_dir, rejects, ["file_name", "line_no"], partition_by="kind")
            names = lines.select("file_name").distinct()
            names.write.mode("append").parquet(f"{table_dir}/{PROCESSED_FILES}")
        finally:
            checked.unpersist()

    return _start(stream, handle, checkpoint_dir, trigger=trigger)


# --- Current observations from landing files ------------------------------------------------

LANDED = ["landed_at", "file_name", "line_no"]


def last_landed(rows: DataFrame) -> DataFrame:
    """Per site-day, the whole row that landed last (then the greatest file name and line)."""
    last = F.max(F.struct(*LANDED, "weather_code", *MEASURES)).alias("_last")
    return rows.groupBy(*DAY_KEY).agg(last).select(
        *DAY_KEY, "_last.*", F.year("record_date").alias("year"), F.month("record_date").alias("month")
    )


def start_landing_current_observations(
    stream: DataFrame, landed: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, trigger=None
) -> StreamingQuery:
    """Keeps the last landed observation of each site-day from a stream of landing lines.

    ``landed`` says when each file landed; a file that it does not list adds nothing.
    A row only replaces one that landed earlier, so neither the order in which files
    are found nor a replayed batch changes the table.  Rejected lines go to the quarantine.
    """

    def handle(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        checkpoint_root(spark)
        checked = landing.checked_lines(lines.join(landed.select("file_name"), "file_name", "left_semi")).persist()
        try:
            rows = landing.weather_rows(checked).join(landed, "file_name")
            updates = last_landed(rows).checkpoint()
            existing = read_table(spark, table_dir)
            if existing is not None:
                known = existing.join(updates.select("year", "month", *DAY_KEY), ["year", "month", *DAY_KEY], "left_semi")
                updates = last_landed(known.select(*updates.columns).unionByName(updates)).checkpoint()
            upsert_rows(spark, table_dir, updates, DAY_KEY)
            rejects = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason")
            append_new(spark, quarantine_dir, rejects.distinct(), ["file_name", "line_no"], partition_by="kind")
        finally:
            checked.unpersist()

    return _start(stream, handle, checkpoint_dir, trigger=trigger)


def read_landing_current_observations(spark, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*DAY_KEY, "weather_code", *MEASURES, "file_name", "line_no", "landed_at")


# --- Extreme weather alerts -----------------------------------------------------------------


def qualifying_rows(stream: DataFrame, precipitation_above: float, gust_above: float) -> DataFrame:
    """Rows with a usable date, precipitation depth above P and gusts above G (missing never qualifies)."""
    rows = stream.select(
        "location_id",
        usable_date("record_date").alias("record_date"),
        nan_to_null("precipitation_sum").alias("precipitation_sum"),
        nan_to_null("wind_gusts_10m_max").alias("wind_gusts_10m_max"),
        "ingested_at",
    )
    return rows.where(
        F.col("record_date").isNotNull()
        & (F.col("precipitation_sum") > precipitation_above)
        & (F.col("wind_gusts_10m_max") > gust_above)
    )


def first_alerts(rows: DataFrame) -> DataFrame:
    """Per site-day, the earliest qualifying row (largest depth, then gust, among equal arrivals)."""
    first = rows.groupBy(*DAY_KEY).agg(
        F.min(
            F.struct(
                F.col("ingested_at"),
                (-F.col("precipitation_sum")).alias("neg_mm"),
                (-F.col("wind_gusts_10m_max")).alias("neg_gust"),
            )
        ).alias("_first")
    )
    return first.select(
        *DAY_KEY,
        F.col("_first.ingested_at").alias("alert_at"),
        (-F.col("_first.neg_mm")).alias("precipitation_sum"),
        (-F.col("_first.neg_gust")).alias("wind_gusts_10m_max"),
        F.year("record_date").alias("year"),
    )


def start_extreme_weather_alerts(
    stream: DataFrame,
    precipitation_above: float,
    gust_above: float,
    table_dir: str,
    checkpoint_dir: str,
    trigger=None,
) -> StreamingQuery:
    """Keeps one alert per site-day: its earliest-arrived qualifying row.

    Files need not come in the order in which their rows arrived, so a batch may
    hold an earlier row than the alert in the table, which it then replaces.  A
    later correction never withdraws an alert, and a replayed batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = first_alerts(qualifying_rows(batch, precipitation_above, gust_above))
        existing = read_table(batch.sparkSession, table_dir)
        if existing is not None:
            known = existing.join(alerts.select(*DAY_KEY), DAY_KEY, "left_semi").select(*DAY_KEY, F.col("alert_at").alias("ingested_at"), "precipitation_sum", "wind_gusts_10m_max")
            alerts = first_alerts(known.unionByName(alerts.drop("year").withColumnRenamed("alert_at", "ingested_at")))
        upsert_rows(batch.sparkSession, table_dir, alerts, DAY_KEY, partition_by="year")

    return _start(stream, handle, checkpoint_dir, trigger=trigger)


def read_alerts(spark, table_dir: str) -> DataFrame:
    table = read_table(spark, table_dir)
    if table is None:
        return spark.createDataFrame(
            [], "location_id bigint, record_date date, alert_at timestamp, precipitation_sum double, wind_gusts_10m_max double"
        )
    return table.select(*DAY_KEY, "alert_at", "precipitation_sum", "wind_gusts_10m_max")
