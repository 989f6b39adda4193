"""Test each query against the reference SQL statement of the same name, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from dustjacket.cli import get_named_queries
from tests.comparing import assert_same_rows, collect_rows, run_sql


def get_queries_with_sql():
    for name, query in get_named_queries().items():
        sql_module = f"{query.__module__}_sql"
        sql = find_spec(sql_module) and getattr(
            import_module(sql_module), name.upper(), None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    actual_df = query(spark, folder)
    expected = run_sql(folder, sql)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, collect_rows(expected))
