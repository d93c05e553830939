"""The analyses: one function per report, from DataFrames to a DataFrame.

Reports that SQL can state exactly also ship their reference SQL as a
``.sql`` file beside the module (DuckDB dialect, over views named after the
tables); the test-suite compares each report with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of all reports that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
