"""Test each job's output against its reference SQL spec."""

import pytest

from tests.compare import assert_same_rows, run_sql
from tilth.catalog import QUERIES
from tilth.specs import load_sql_spec

QUERIES_WITH_SPECS = [name for name, query in QUERIES.items() if load_sql_spec(query)]


def assert_matches_spec(spark, name, data_dir):
    query = QUERIES[name]
    expected = run_sql(load_sql_spec(query), data_dir)
    assert_same_rows(query(spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_typical_data(spark, small_dir, name):
    assert_matches_spec(spark, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
@pytest.mark.usefixtures("like_a_cluster")
def test_query_matches_spec_on_edge_cases(spark, awkward_dir, name):
    assert assert_matches_spec(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_WITH_SPECS:
        assert_matches_spec(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
