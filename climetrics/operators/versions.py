"""Current versions of re-delivered site-days.

The feed re-sends site-days: exact repeats, corrections arriving days later
and provisional versions from gateway stations.  The current row of a
site-day is the one that arrived last; ties between rows with the same
arrival time are broken by caller-chosen measures (missing lowest) and then
by the remaining columns, so the choice never depends on row order.

The choice is one hash aggregate, ``max(struct(order..., payload...))`` per
(location_id, record_date).  It combines map-side, so a site that re-sends
many versions of each day is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_rows(
    typed: DataFrame,
    tie_breakers: list[str],
    payload: list[str],
    keys: tuple[str, ...] = ("location_id", "record_date"),
    versions: str | None = None,
) -> DataFrame:
    """One row per key: the latest ``ingested_at``, then the largest tie-breakers.

    ``typed`` must already have NaN turned into NULL (NULL orders lowest).
    ``payload`` columns are carried from the chosen row; ``versions`` names an
    optional count of all rows of the key.
    """
    order = ["ingested_at", *tie_breakers]
    rest = [c for c in payload if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_current")
    aggs = [best]
    if versions:
        aggs.append(F.count(F.lit(1)).cast("int").alias(versions))
    out = typed.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_current").getField(c).alias(c) for c in order + rest]]
    if versions:
        cols.append(versions)
    return out.select(*cols)
