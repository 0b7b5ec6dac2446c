"""Test that each query with reference SQL returns the same columns, types and rows as that SQL in DuckDB."""

import pkgutil
from importlib import import_module

import pytest
from pyspark.sql.pandas.types import to_arrow_schema

import orderlake.queries
from tests.support.compare import assert_same_rows, run_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(orderlake.queries.__path__):
        members = vars(import_module(f"orderlake.queries.{module_info.name}"))
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, shop, query, sql):
    expected = run_sql(shop, sql)
    actual = query(spark, shop)
    assert actual.columns == expected.column_names
    assert to_arrow_schema(actual.schema).types == expected.schema.types
    assert_same_rows(actual, expected)
