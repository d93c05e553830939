"""Text renderings of reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetrics.sources.sinks import tab_separated


def number_text(c: Column) -> Column:
    """A double as round-trip text with at least one fractional digit: 277.0, 1.0E7 or 1.25E-4.

    Spark writes an exponent where the size is under 0.001 or from ten million on.
    """
    return c.cast("string")


def _two_digit_month() -> Column:
    return F.lpad(F.col("month").cast("string"), 2, "0")


def monthly_climate_report_lines(summary: DataFrame) -> DataFrame:
    """One ``district,YYYY,MM<TAB>Total Precipitation=..., Mean Temperature=...`` line per row."""
    line = tab_separated(
        [F.col("district"), F.col("year").cast("string"), _two_digit_month()],
        [
            F.concat(F.lit("Total Precipitation="), number_text(F.col("total_precipitation_hours"))),
            F.concat(F.lit("Mean Temperature="), number_text(F.col("mean_temperature"))),
        ],
    )
    return summary.select(line.alias("line"))


def wettest_month_line(winner: DataFrame) -> DataFrame:
    """The wettest month as one ``year,MM<TAB>total`` line."""
    line = tab_separated(
        [F.col("year").cast("string"), _two_digit_month()], [number_text(F.col("total_precipitation_hours"))]
    )
    return winner.select(line.alias("line"))
