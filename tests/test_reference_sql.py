"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from dwellscope.compare import diff, duckdb_over
from dwellscope.plans import loads, reports
from dwellscope.reference_sql import all_sql

# Queries whose whole job lives in the library; the streaming runs need their
# input laid out as arriving files first and are checked with the entry points.
JOBS = {n: getattr(reports, n, None) or getattr(loads, n, None) for n in all_sql()}
NAMES = sorted(n for n, f in JOBS.items() if f is not None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    con = duckdb_over(folder)
    assert diff(JOBS[name](spark, folder), con, all_sql()[name]) is None
