"""Test that each named query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from changestream.plans.index import discover_queries, load_sql_statements
from tests.sql_comparison import assert_same_result, open_tables

QUERIES = discover_queries()
SQL_STATEMENTS = load_sql_statements()
SPLITTING_QUERIES = [
    "edit_wars",
    "events_with_flag_history",
    "raw_records",
    "raw_store_retention",
    "rolling_bursts",
    "similar_users",
    "user_profiles",
]


def assert_matches_sql(spark, name, data_dir):
    assert_same_result(
        QUERIES[name](spark, str(data_dir)),
        open_tables(data_dir).sql(SQL_STATEMENTS[name]),
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, name, data_dir):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_splitting_skewed_keys_preserves_results(spark, name, data_dir, tiny_parts):
    assert_matches_sql(spark, name, data_dir)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
