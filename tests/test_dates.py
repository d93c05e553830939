import datetime as dt

from pyspark.sql import functions as F

from climetrics.functions.dates import date_reject_reason, season, usable_date, week_of_month


def test_usable_dates_and_reasons(spark):
    cases = [
        ("7/3/2015", dt.date(2015, 3, 7), None),
        ("07/03/2015", dt.date(2015, 3, 7), None),
        ("  7/3/2015 ", dt.date(2015, 3, 7), None),
        ("29/2/2016", dt.date(2016, 2, 29), None),
        ("30/2/2016", None, "impossible_date"),
        ("29/2/2015", None, "impossible_date"),
        ("5/13/2015", None, "impossible_date"),
        ("0/3/2015", None, "impossible_date"),
        ("2015-03-07", None, "bad_format"),
        ("7/3/15", None, "bad_format"),
        ("1/x/2015", None, "bad_format"),
        ("", None, "missing_date"),
        ("   ", None, "missing_date"),
        (None, None, "missing_date"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(usable_date("s").alias("d"), date_reject_reason("s").alias("r")).collect()
    for (text, want_date, want_reason), row in zip(cases, got):
        assert row.d == want_date, text
        assert row.r == want_reason, text


def test_season_and_week_of_month(spark):
    df = spark.createDataFrame([(m,) for m in [None, *range(1, 13)]], "m int")
    seasons = [r[0] for r in df.select(season("m")).collect()]
    assert seasons[0] is None
    assert seasons[1:] == ["Sep-Mar"] * 3 + ["Apr-Aug"] * 5 + ["Sep-Mar"] * 4
    days = [1, 7, 8, 14, 15, 21, 22, 28, 29, 31]
    d = spark.createDataFrame([(dt.date(2016, 1, x),) for x in days], "d date")
    weeks = [r[0] for r in d.select(week_of_month(F.col("d"))).collect()]
    assert weeks == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
