"""Tests for named queries: parity with the reference SQL and physical plan checks."""

import pytest

from deedbook.queries import sql
from deedbook.queries.catalog import discover_queries
from tests.comparison import assert_same_table, connect_duckdb

QUERIES = discover_queries()

# Together, these queries cover every operator that switches strategy for large inputs.
SIZE_DEPENDENT_QUERIES = [
    "age_price_correlation",
    "box_stats",
    "etl_neighborhood_kpis",
    "extraction_job",
    "price_ranks",
    "spread_summary",
]


@pytest.fixture(scope="module")
def stated_result(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda name: connection.sql(sql.build_statement(name)).to_arrow_table()


def test_every_sql_statement_has_matching_query():
    assert set(sql.names()) <= set(QUERIES)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_above_size_limits(
    spark, data_dir, stated_result, name, tight_limits
):
    assert_same_table(QUERIES[name](spark, data_dir).toArrow(), stated_result(name))


def test_market_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    QUERIES["borough_anova"](spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sale_price,100.0)" in plan
    assert "ReadSchema: struct<borough_name:string,sale_price:double>" in plan
