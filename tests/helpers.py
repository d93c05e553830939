"""Builders of small hand-made tables for the tests.

All rows are made up for the tests; they describe no real place or day.
"""

from __future__ import annotations

import datetime as dt

from climetrics import schemas

UTC = dt.timezone.utc


def ts(day: str, hour: int = 12, minute: int = 0) -> dt.datetime:
    """A UTC arrival time on a day given as yyyy-mm-dd."""
    y, m, d = (int(x) for x in day.split("-"))
    return dt.datetime(y, m, d, hour, minute, tzinfo=UTC)


def obs_row(location_id, record_date, ingested_at=None, weather_code=None, **measures):
    """One observation row; measures not given are NULL."""
    row = {f.name: None for f in schemas.OBSERVATIONS.fields}
    row.update(location_id=location_id, record_date=record_date, weather_code=weather_code)
    row["ingested_at"] = ingested_at or ts("2024-07-01")
    for k, v in measures.items():
        if k not in row:
            raise KeyError(k)
        row[k] = v
    return tuple(row[f.name] for f in schemas.OBSERVATIONS.fields)


def observations(spark, rows):
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def sites(spark, pairs):
    """A site list from (location_id, city_name) pairs; other columns NULL."""
    rows = [(i, None, None, None, 19800, "Asia/Colombo", "0530", name) for i, name in pairs]
    return spark.createDataFrame(rows, schemas.SITES)


def lines(spark, files: dict[str, list[str]]):
    """Landing lines from {file_name: [line, ...]}, numbered from 1."""
    rows = [(f, i + 1, text) for f, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.LANDING_LINES)
