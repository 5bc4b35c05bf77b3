"""Compare every query that has a SQL equivalent against DuckDB, using the input tables plus edge-case rows."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.expected_results import EXPECTED_SQL


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    expected = run_sql(EXPECTED_SQL[query], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward_dir), expected)
