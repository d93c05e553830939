"""Typing of the observation feed.

``clean_observations`` keeps every row with a usable date (repeats and
re-sent versions included), parses the date once, adds calendar columns
and turns NaN measures into NULL.  Rows with unusable dates go to
``observation_rejects`` with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.functions.dates import date_reject_reason, usable_date
from climetrics.functions.measures import nan_to_null
from climetrics.schemas import MEASURES

CLEAN_COLUMNS = [
    "location_id",
    "record_date",
    "year",
    "month",
    "weather_code",
    *MEASURES,
    "ingested_at",
]


def typed_observations(obs: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Rows with a usable date, typed: record_date as date, year, month, NaN as NULL.

    ``measures`` limits the carried measures (column pruning reaches the scan).
    The date is parsed once per row: the parsed values come out of a
    one-element ``inline`` generator, so the filter on them cannot be pushed
    below the parse and evaluate it a second time.  A feed that is already
    typed (``record_date`` a date, as written by the clean-observations job)
    is used as it is.
    """
    keep = MEASURES if measures is None else measures
    types = dict(obs.dtypes)
    # Files read as CSV do not say when a row arrived.
    arrival = [c for c in ("ingested_at",) if c in types]
    if types.get("record_date") == "date":
        # The clean table: its year column is the partition column, so
        # filters on year prune partitions.
        calendar = [c for c in ("year", "month") if c in types]
        out = obs.select(
            "location_id",
            "weather_code",
            *arrival,
            "record_date",
            *[nan_to_null(m).alias(m) for m in keep],
            *calendar,
        ).where(F.col("record_date").isNotNull())
        if "year" not in calendar:
            out = out.withColumn("year", F.year("record_date"))
        if "month" not in calendar:
            out = out.withColumn("month", F.month("record_date"))
        return out
    else:
        parsed = F.struct(usable_date("record_date").alias("record_date"), *[nan_to_null(m).alias(m) for m in keep])
        out = obs.select("location_id", "weather_code", *arrival, F.inline(F.array(parsed)))
    return (
        out.where(F.col("record_date").isNotNull())
        .withColumn("year", F.year("record_date"))
        .withColumn("month", F.month("record_date"))
    )


def clean_observations(obs: DataFrame) -> DataFrame:
    """The typed feed with the columns of the clean table, in order."""
    return typed_observations(obs).select(*CLEAN_COLUMNS)


def observation_rejects(obs: DataFrame) -> DataFrame:
    """Rows whose record date is unusable, with the raw text and the reason."""
    return (
        obs.select(
            "location_id",
            "record_date",
            "ingested_at",
            date_reject_reason("record_date").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def measure_columns(obs: DataFrame, measures: list[str]) -> DataFrame:
    """All rows (dates unread) with the listed measures, NaN turned to NULL."""
    return obs.select("location_id", *[nan_to_null(m).alias(m) for m in measures])
