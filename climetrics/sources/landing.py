"""Parsing of raw landing files into typed rows and a quarantine.

Landing files arrive as text lines (file_name, line_no, line).  A file whose
base name (after the last '/') contains 'location' in any case is a site
file; any other is a weather file - a directory called ``locations`` does
not make a site file.  Per line:

1. one trailing carriage return is dropped (CRLF files);
2. blank lines and header lines (first field ``location_id``, any case) are
   skipped, wherever they occur in the file;
3. fields are split on commas outside double quotes, lose their quotes and
   are trimmed;
4. the line is checked in order - short_row, missing_id, bad_id, then
   missing_date and bad_date for weather lines or missing_name for site
   lines - and either becomes a typed row or goes to the quarantine with the
   first failed check.

Everything is built-in column expressions (regex split, ``transform``,
``try_cast``), so parsing stays inside generated JVM code and scales with
the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetrics.functions.dates import usable_date
from climetrics.schemas import MEASURES, SITE_FILE_COLUMNS, WEATHER_FILE_COLUMNS

# A comma followed by an even number of double quotes up to the end of the
# line lies outside quotes (possessive quantifiers: no backtracking).
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
WHOLE_NUMBER_TEXT = r"^[+-]?\d+\z"
MIN_WEATHER_FIELDS = 14
MIN_SITE_FIELDS = 8
# The bits of Spark's increasing ids that count a task's rows; the others number the task.
ROW_IN_TASK = (1 << 33) - 1


def file_kind(file_name: Column) -> Column:
    """'site' when the base name contains 'location' (any case), else 'weather'."""
    base = F.regexp_extract(file_name, r"[^/]*$", 0)
    return F.when(F.lower(base).contains("location"), F.lit("site")).otherwise(F.lit("weather"))


def split_fields(line: Column) -> Column:
    """The line's fields: split outside quotes, quotes removed, trimmed.

    Lines without a double quote (nearly all) take a plain comma split; only
    quoted lines pay for the quote-aware pattern.
    """
    raw = F.when(line.contains('"'), F.split(line, COMMA_OUTSIDE_QUOTES, -1)).otherwise(F.split(line, ",", -1))
    return F.transform(raw, lambda f: F.trim(F.regexp_replace(F.trim(f), '"', "")))


def number(text: Column) -> Column:
    """Decimal text as a double; empty, NaN, Infinity and anything else become NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Whole-number text as an integer type; anything else (or overflow) becomes NULL."""
    return F.when(text.rlike(WHOLE_NUMBER_TEXT), text.try_cast(type_name))


def nonempty(text: Column) -> Column:
    return F.when(text != "", text)


def field(i: int) -> Column:
    """1-based field ``i`` of the parsed line, NULL when the line is shorter."""
    return F.get(F.col("fields"), i - 1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Content lines (blank and header lines skipped) with ``kind`` and ``fields``.

    The fields are produced by a one-element ``inline`` generator, so they
    are split once per line: later filters and projections read the
    generated column instead of re-evaluating the split.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    content = lines.select(
        "file_name",
        "line_no",
        file_kind(F.col("file_name")).alias("kind"),
        text.alias("text"),
    ).where(F.trim(F.col("text")) != "")
    out = content.select(
        "file_name",
        "line_no",
        "kind",
        F.inline(F.array(F.struct(F.col("text").alias("text"), split_fields(F.col("text")).alias("fields")))),
    )
    return out.where(F.lower(F.get(F.col("fields"), 0)) != "location_id")


def _reason() -> Column:
    n = F.size("fields")
    weather = F.col("kind") == "weather"
    id_text = field(1)
    return (
        F.when(weather & (n < MIN_WEATHER_FIELDS), "short_row")
        .when(~weather & (n < MIN_SITE_FIELDS), "short_row")
        .when(id_text == "", "missing_id")
        .when(whole_number(id_text).isNull(), "bad_id")
        .when(weather & (field(2) == ""), "missing_date")
        .when(weather & usable_date(field(2)).isNull(), "bad_date")
        .when(~weather & (field(8) == ""), "missing_name")
    )


def checked_lines(lines: DataFrame) -> DataFrame:
    """Parsed content lines with ``reason`` (NULL when the line passes every check)."""
    return parsed_lines(lines).withColumn("reason", _reason())


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become observation or site rows, with the first failed check."""
    return checked_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "kind", "reason"
    )


def weather_rows(checked: DataFrame) -> DataFrame:
    """Accepted weather lines as typed observation rows (without ingested_at)."""
    accepted = checked.where((F.col("kind") == "weather") & F.col("reason").isNull())
    cols = [
        F.col("file_name"),
        F.col("line_no"),
        whole_number(field(1)).alias("location_id"),
        usable_date(field(2)).alias("record_date"),
        whole_number(field(3), "int").alias("weather_code"),
    ]
    for i, m in enumerate(MEASURES, start=4):
        cols.append(number(field(i)).alias(m))
    cols.append(nonempty(field(WEATHER_FILE_COLUMNS.index("sunrise") + 1)).alias("sunrise"))
    cols.append(nonempty(field(WEATHER_FILE_COLUMNS.index("sunset") + 1)).alias("sunset"))
    return accepted.select(*cols)


def site_rows(checked: DataFrame) -> DataFrame:
    """Accepted site lines as typed site rows; ids and zone abbreviations kept as written."""
    accepted = checked.where((F.col("kind") == "site") & F.col("reason").isNull())
    pos = {c: i + 1 for i, c in enumerate(SITE_FILE_COLUMNS)}
    return accepted.select(
        "file_name",
        "line_no",
        whole_number(field(pos["location_id"])).alias("location_id"),
        number(field(pos["latitude"])).alias("latitude"),
        number(field(pos["longitude"])).alias("longitude"),
        number(field(pos["elevation"])).alias("elevation"),
        whole_number(field(pos["utc_offset_seconds"]), "int").alias("utc_offset_seconds"),
        nonempty(field(pos["timezone"])).alias("timezone"),
        nonempty(field(pos["timezone_abbreviation"])).alias("timezone_abbreviation"),
        nonempty(field(pos["city_name"])).alias("city_name"),
    )


def ingest_landing_files(lines: DataFrame) -> DataFrame:
    """Typed observation rows of every accepted weather-file line."""
    return weather_rows(checked_lines(lines))


def ingest_site_files(lines: DataFrame) -> DataFrame:
    """Typed site rows of every accepted site-file line."""
    return site_rows(checked_lines(lines))


def _inferred_type(values: Column) -> list[Column]:
    return [
        F.bool_and(values.rlike(WHOLE_NUMBER_TEXT) & values.try_cast("int").isNotNull()).alias("_int"),
        F.bool_and(values.rlike(WHOLE_NUMBER_TEXT) & values.try_cast("bigint").isNotNull()).alias("_long"),
        F.bool_and(values.try_cast("double").isNotNull()).alias("_double"),
        F.bool_and(F.lower(values).isin("true", "false")).alias("_bool"),
        F.bool_and(F.try_to_timestamp(values).isNotNull()).alias("_ts"),
    ]


def inferred_landing_schema(lines: DataFrame) -> DataFrame:
    """Column names from the weather files' header and the type their values support.

    Types follow Spark's CSV inference: int, bigint, double, boolean,
    timestamp, else string, judged over every non-empty value of the column
    in every weather file (header lines excluded); a column without a value
    is string.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    # Values keep their surrounding blanks, as a CSV reader sees them: a
    # padded integer such as " 12" only reads as a double.
    raw = F.when(text.contains('"'), F.split(text, COMMA_OUTSIDE_QUOTES, -1)).otherwise(F.split(text, ",", -1))
    weather = lines.where(file_kind(F.col("file_name")) == "weather").select(
        F.transform(raw, lambda f: F.regexp_replace(f, '"', "")).alias("fields")
    )
    is_header = F.lower(F.trim(F.get(F.col("fields"), 0))) == "location_id"
    names = (
        weather.where(is_header)
        .select(F.posexplode(F.transform("fields", lambda f: F.trim(f))).alias("position", "column_name"))
        .groupBy("position")
        .agg(F.mode("column_name", deterministic=True).alias("column_name"))
    )
    values = (
        weather.where(~is_header & (F.size("fields") > 1))
        .select(F.posexplode("fields").alias("position", "value"))
        .where(F.col("value") != "")
        .groupBy("position")
        .agg(*_inferred_type(F.col("value")))
    )
    dtype = (
        F.when(F.col("_int"), "int")
        .when(F.col("_long"), "bigint")
        .when(F.col("_double"), "double")
        .when(F.col("_bool"), "boolean")
        .when(F.col("_ts"), "timestamp")
        .otherwise("string")
    )
    return (
        names.join(values, "position", "left")
        .select((F.col("position") + 1).cast("int").alias("position"), "column_name", dtype.alias("data_type"))
    )


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as landing lines (file_name, line_no, line).

    Spark cuts large files into splits that are read by different tasks.  A line's
    number is its place in its split plus the lines of the splits before it, which one
    small row per split gives; the lines themselves are not shuffled for it.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().bitwiseAND(ROW_IN_TASK).alias("row"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("start"))
    return lines.join(starts, ["file_name", "split"]).select("file_name", (F.col("row") + F.col("start")).alias("line_no"), "line")


def read_landing_dir(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Splits one landing directory into (observations, sites) by each file's base name."""
    checked = checked_lines(read_landing_files(spark, path))
    return weather_rows(checked), site_rows(checked)
