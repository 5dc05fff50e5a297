"""Compare each named query's output with its reference SQL."""

import pytest

from raintide.plans import stages, streams
from raintide.plans.catalog import get_named_queries, load_result_sql
from tests.comparison import assert_tables_equal, connect_duckdb

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_result_sql(query)]

# Stages run as part of other queries, and streams have their own tests on the edge-case tables.
COVERED_ELSEWHERE = (stages.__name__, streams.__name__)


def assert_matches_sql(spark, query_name, data_dir):
    expected = (
        connect_duckdb(data_dir)
        .sql(load_result_sql(QUERIES[query_name]))
        .to_arrow_table()
    )
    assert_tables_equal(QUERIES[query_name](spark, str(data_dir)).toArrow(), expected)
    return expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    assert_matches_sql(spark, name, data_root / "sf0.001")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITH_SQL
        if QUERIES[name].__module__ not in COVERED_ELSEWHERE
    ],
)
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, awkward_dir, name):
    assert assert_matches_sql(spark, name, awkward_dir).num_rows > 0


@pytest.mark.parametrize(
    "query", [stages.readings_in_time_order, stages.history_newest_first]
)
def test_sorted_queries_match_sql_row_order(spark, awkward_dir, query):
    expected = connect_duckdb(awkward_dir).sql(load_result_sql(query)).to_arrow_table()
    assert query(spark, str(awkward_dir)).toArrow().to_pylist() == expected.to_pylist()
