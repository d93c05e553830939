"""Typed readers for the weather tables.

Tables live as Parquet datasets under one data directory, one dataset per
table (``<data_dir>/daily_weather.parquet``, ``<data_dir>/weather_sites.parquet``
and ``<data_dir>/landing_lines.parquet``).  Every reader declares its schema,
so no inference pass runs and column pruning and filter pushdown reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetrics import schemas

OBSERVATIONS_TABLE = "daily_weather"
SITES_TABLE = "weather_sites"
LANDING_TABLE = "landing_lines"
LANDING_FILES_TABLE = "landing_files"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table under a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw daily observation feed, as delivered (dirty rows included)."""
    return spark.read.schema(schemas.OBSERVATIONS).parquet(table_path(data_dir, OBSERVATIONS_TABLE))


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site list, duplicates and blank names included."""
    return spark.read.schema(schemas.SITES).parquet(table_path(data_dir, SITES_TABLE))


def read_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landing-file lines: (file_name, line_no, line)."""
    return spark.read.schema(schemas.LANDING_LINES).parquet(table_path(data_dir, LANDING_TABLE))


def read_landing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each landing file arrived: (file_name, landed_at)."""
    return spark.read.schema(schemas.LANDING_FILES).parquet(table_path(data_dir, LANDING_FILES_TABLE))


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Observation CSV files with a header, bound to the declared schema by position."""
    return (
        spark.read.schema(schemas.OBSERVATIONS_CSV)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_sites_csv(spark: SparkSession, path: str) -> DataFrame:
    """Site CSV files with a header, bound to the declared schema by position."""
    return spark.read.schema(schemas.SITES).option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV files with a header, types inferred from the values (an extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True)
