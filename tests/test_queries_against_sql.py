"""Check that each deterministic query returns the same result as its reference SQL."""

import importlib
import importlib.util

import pytest

from cartclock.plans.catalog import get_named_queries
from tests.comparing import assert_matches_sql


def _collect_query_sql_params():
    for name, query in get_named_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        sql = importlib.util.find_spec(sql_module_name) and getattr(
            importlib.import_module(sql_module_name), name.upper(), None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


parametrize_queries = pytest.mark.parametrize(
    "query, sql", list(_collect_query_sql_params())
)


@parametrize_queries
def test_query_matches_sql_on_sample_data(spark, small_data, query, sql):
    assert_matches_sql(query(spark, small_data), sql, small_data)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_data, as_if_huge, query, sql
):
    assert_matches_sql(query(spark, awkward_data), sql, awkward_data)
