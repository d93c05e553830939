"""The weather database in the session catalog.

``register_weather_catalog`` creates (if missing) a database holding:

* ``observations`` - an external table over the observation files with the
  declared schema (dropping it never deletes data);
* ``sites`` - the site list; each load is written to a folder of its own
  under ``sites`` in the database location, and then the table is switched to
  it, so a rerun replaces the rows, and a load that fails leaves the old ones;
* ``site_view`` (location_id, city_name) and ``weather_view`` (the six
  observation columns the reports read, ET0 under its short name).

Every statement is safe to rerun.  Folders of earlier loads stay until their owner
removes them, so queries that still read them can finish.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from climetrics.schemas import OBSERVATIONS, OBSERVATIONS_CSV

# Comma-delimited files that keep text as it is, line breaks within a field included.
DELIMITED = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# One task reads a whole file with line breaks in fields, so files stay small.
ROWS_PER_FILE = 500_000


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _switch_table(spark: SparkSession, table: str, schema: StructType, source: str, location: str) -> None:
    """Makes an external table read ``location``: one change of the catalog where its columns stay the same."""
    if spark.catalog.tableExists(table):
        if _ddl(spark.table(table).schema) == _ddl(schema):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING {source} LOCATION '{location}'")


def register_weather_catalog(
    spark: SparkSession, observations_path: str, sites: DataFrame, database: str = "weather"
) -> DataFrame:
    """Registers the weather database and returns its weather view."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    _switch_table(spark, f"`{database}`.observations", OBSERVATIONS, "parquet", observations_path)
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/") + f"/sites/{uuid4().hex}"
    sites.write.parquet(location)
    _switch_table(spark, f"`{database}`.sites", sites.schema, "parquet", location)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.site_view AS "
        f"SELECT location_id, city_name FROM `{database}`.sites"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.weather_view AS "
        "SELECT location_id, record_date, temperature_2m_max, temperature_2m_mean, "
        "precipitation_hours, et0_fao_evapotranspiration AS evapotranspiration "
        f"FROM `{database}`.observations"
    )
    return spark.table(f"`{database}`.weather_view")


def _delimited_table(spark: SparkSession, rows: DataFrame, schema, path: str, table: str) -> None:
    """Writes ``rows`` as delimited files to a new folder under ``path`` and makes an external table read them."""
    location = f"{path}/{uuid4().hex}"
    text = [F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in rows.dtypes]
    rows.select(*text).write.options(**DELIMITED, maxRecordsPerFile=ROWS_PER_FILE).csv(location)
    options = ", ".join(f"'{k}' '{v}'" for k, v in DELIMITED.items())
    _switch_table(spark, table, schema, f"csv OPTIONS ({options})", location)


def register_delimited_catalog(
    spark: SparkSession, obs: DataFrame, sites: DataFrame, folder: str, database: str = "weather_files"
) -> DataFrame:
    """Stages observations and sites as comma-delimited files and registers tables over them.

    Returns the table ``observations``, whose ET0 column is called ``evapotranspiration``;
    the table ``sites`` lies beside it.  Empty text becomes null.  Both tables are external,
    so dropping one leaves its files, and a rerun replaces their rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    short = {"et0_fao_evapotranspiration": "evapotranspiration"}
    schema = StructType([StructField(short.get(f.name, f.name), f.dataType) for f in OBSERVATIONS_CSV.fields])
    staged = obs.select(*OBSERVATIONS_CSV.names).withColumnsRenamed(short)
    _delimited_table(spark, staged, schema, f"{folder}/observations", f"`{database}`.observations")
    _delimited_table(spark, sites, sites.schema, f"{folder}/sites", f"`{database}`.sites")
    return spark.table(f"`{database}`.observations")
