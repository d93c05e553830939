"""Measure hygiene: NaN becomes NULL so that every aggregate skips it."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NULL where the value is NaN, the value otherwise."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c) -> Column:
    """True when a measure is NULL or NaN."""
    col = _col(c)
    return col.isNull() | F.isnan(col)
