"""Test each catalog query against its reference SQL, where available."""

import pytest

from saleslens import sql
from saleslens.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.samples import LARGE_SCALE_CONF

QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(name, data_dir, side_by_side):
    result = side_by_side(lambda spark, name: QUERIES[name](spark, data_dir))
    assert_matches_sql(result, data_dir, name)
    assert len(result) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_conf(
    name, awkward_dir, side_by_side
):
    result = side_by_side(
        lambda spark, name: QUERIES[name](spark, awkward_dir), LARGE_SCALE_CONF
    )
    assert_matches_sql(result, awkward_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(name, empty_dir, side_by_side):
    result = side_by_side(lambda spark, name: QUERIES[name](spark, empty_dir))
    assert_matches_sql(result, empty_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(name, empty_dir, side_by_side):
    result = side_by_side(lambda spark, name: QUERIES[name](spark, empty_dir))
    if name == "secured_broker_round_trip":
        assert result["received"].to_pylist() == [0, 0]
    else:
        assert len(result) == 0
