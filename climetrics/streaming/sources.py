"""Streaming file sources and run helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climetrics import schemas


def table_pattern(data_dir: str, name: str) -> str:
    """A path that a stream can read whether the table is one file or a folder of part files.

    A file stream takes a plain path for a folder; with a pattern it lists what matches.
    """
    return f"{data_dir}/{name}.parque[t]"


def observation_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Observation Parquet files appearing under ``path``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing-line Parquet files (file_name, line_no, line) appearing under ``path``."""
    reader = spark.readStream.schema(schemas.LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_notice_stream(spark: SparkSession, path: str) -> DataFrame:
    """Landing notices (file_name, landed_at) from Parquet files appearing under ``path``."""
    return spark.readStream.schema(schemas.LANDING_FILES).parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Waits for a query started with an available-now trigger and re-raises its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
