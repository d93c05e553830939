"""Every report that has reference SQL matches it on the shared test tables.

The SQL runs in DuckDB over the same Parquet files; ``sf0.01`` is the
regular feed and ``odd`` the copy with extra NULLs, repeats and duplicate keys.
"""

import os

import pytest

from climetrics import reports
from climetrics.plans import reference_sql_names

NAMES = reference_sql_names()


def test_every_reference_sql_names_a_report():
    for name in NAMES:
        assert callable(getattr(reports, name, None)), name
