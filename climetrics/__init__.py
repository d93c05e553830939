"""Spark-native analytics for daily weather observations.

The package turns a raw daily observation feed and a site list into
climate summaries, district rankings, data-quality reports, streaming
current tables and regression models of evapotranspiration.  Every job is
a composition of DataFrame operations, so Spark plans, partitions and
shuffles the work.

Layout:

* ``functions`` - column expressions (date parsing, NaN handling, calendar
  buckets, exact rounding).
* ``sources`` - typed readers, landing-file parsing, the catalog and sinks.
* ``operators`` - reusable DataFrame-to-DataFrame steps (district lookup,
  current versions, top-k, runs of days, quantiles).
* ``plans`` - the analyses themselves, one function per report.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
