"""Check every query that has a SQL equivalent against that reference SQL."""

import pytest

from staffgauge.cli import get_builtin_queries
from staffgauge.queries import (
    feeds_sql,
    people_sql,
    report_sql,
    stores_sql,
    workbooks_sql,
)
from tests.support import assert_matches_sql

CASES = [
    pytest.param(query, getattr(sql_module, f"{name.upper()}_SQL"), id=name)
    for sql_module in (feeds_sql, report_sql, people_sql, stores_sql, workbooks_sql)
    for name, query in get_builtin_queries().items()
    if hasattr(sql_module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
