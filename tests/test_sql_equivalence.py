"""Check that each job with an equivalent SQL query returns the same columns and rows."""

import pytest

from emberbook import sql
from tests.helpers import JOBS, assert_same_rows


@pytest.mark.parametrize("name", [name for name in JOBS if sql.has_statement(name)])
def test_job_matches_reference_sql(data, name):
    result = data.result(name)
    expected = data.sql(name)
    assert result.frame.columns == expected.column_names
    assert_same_rows(result.rows, expected.to_pylist())
