"""Test that every query with a plain SQL definition returns the same rows as that SQL.

Each query runs twice: on the sample tables, which have no hot keys, and on the edge-case tables
with a threshold low enough that frequent IDs use the hot-key plans while the rest do not.
"""

from __future__ import annotations

from concurrent.futures import wait

import pytest

from recohort import plain_sql
from recohort.queries import all_queries
from tests.support import (
    assert_matches_definition,
    hot_key_threshold,
    selected_param_values,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]
HOT_KEY_ROWS = {"small": 1_000_000, "odd": 25}


@pytest.fixture(scope="module", params=HOT_KEY_ROWS)
def comparisons(request, spark, pool):
    input_dir = request.getfixturevalue(request.param)

    def check_query(name):
        result_df = QUERIES[name](spark, input_dir)
        assert "decimal" not in result_df.schema.simpleString()
        row_count = assert_matches_definition(result_df, input_dir, name)
        assert row_count or request.param == "small", "two empty results prove nothing"

    with hot_key_threshold(spark, HOT_KEY_ROWS[request.param]):
        futures = {
            name: pool.submit(check_query, name)
            for name in selected_param_values(request, "name")
        }
        wait(futures.values())
    return futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
