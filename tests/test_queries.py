"""Compare the built-in queries with their reference SQL on sample and edge-case tables."""

import sys

import pytest

from itemsim.queries import get_queries
from itemsim.sources.tables import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql, write_table

QUERIES = get_queries()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return data_dir


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), SQL_STATEMENTS[name], data_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, str(odd_tables)), SQL_STATEMENTS[name], odd_tables
    )
