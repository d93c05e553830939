"""Day-first date parsing and calendar buckets.

The feed writes dates as day-first text (``7/3/2015`` or ``07/03/2015``).
A date is *usable* when the trimmed text has 1-2 digit day and month and a
4-digit year and names a real calendar day.  Parsing never raises: ANSI
mode is on in Spark 4, so ``try_to_date`` is used instead of ``to_date``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def usable_date(raw) -> Column:
    """The parsed date, or NULL when the text is not a usable day-first date."""
    text = F.trim(_col(raw))
    return F.when(
        text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, DAY_FIRST_FORMAT)
    )


def feed_date(obs: DataFrame) -> Column:
    """The record date of a feed: parsed from text, or as it is where the feed is typed already."""
    if dict(obs.dtypes)["record_date"] == "date":
        return F.col("record_date")
    return usable_date("record_date")


def date_reject_reason(raw) -> Column:
    """Why a record date is unusable: missing_date, bad_format or impossible_date.

    NULL when the date is usable.
    """
    text = F.trim(_col(raw))
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing_date"))
        .when(~text.rlike(DAY_FIRST_PATTERN), F.lit("bad_format"))
        .when(F.try_to_date(text, DAY_FIRST_FORMAT).isNull(), F.lit("impossible_date"))
    )


def season(month) -> Column:
    """Growing season of a calendar month: 'Apr-Aug' for 4-8, 'Sep-Mar' otherwise.

    'Sep-Mar' pools January-March with September-December of the same
    calendar year.  A NULL month gives a NULL season.
    """
    m = _col(month)
    return F.when(m.between(4, 8), F.lit("Apr-Aug")).when(m.isNotNull(), F.lit("Sep-Mar"))


def week_of_month(date) -> Column:
    """Week within the month: days 1-7 are week 1, ..., days 29-31 week 5."""
    return (F.floor((F.dayofmonth(_col(date)) - 1) / 7) + 1).cast("int")


def midnight_epoch_seconds(date) -> Column:
    """Seconds since the epoch at midnight UTC starting the date (time-zone free)."""
    return F.unix_date(_col(date)).cast("long") * 86400
