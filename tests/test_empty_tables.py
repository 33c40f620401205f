import pytest

from tallyflow.catalog import table_queries
from tests.comparing import assert_rows_equal

EXPECTED_ROWS_FOR_EMPTY_INPUT = {
    "caller_sql": [
        (table, 0, 0, None) for table in ("event", "person", "person_count")
    ],
}


@pytest.mark.parametrize("name", table_queries())
def test_job_handles_empty_input(spark, empty_tables, name):
    assert_rows_equal(
        table_queries()[name](spark, empty_tables),
        EXPECTED_ROWS_FOR_EMPTY_INPUT.get(name, []),
    )
