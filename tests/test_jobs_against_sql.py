"""Test that each job with a reference SQL query returns the same columns, types and rows as that query."""

import pyarrow as pa
import pytest

from needmap.cli import jobs
from needmap.plans import sql
from tests.support import assert_same_rows, stated


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("name", sorted(set(jobs()) & set(sql.names())))
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = stated(data_dir, name)
    actual = jobs()[name](spark, data_dir).toArrow()
    assert len(expected) > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
