"""Every query with a SQL definition must return the same rows as that SQL does in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from termweave.cli import QUERIES
from tests.support import assert_matches_sql, sample_dir


def get_sql_definition(query):
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_DEFINITIONS = {
    name: sql for name, query in QUERIES.items() if (sql := get_sql_definition(query))
}

pytestmark = pytest.mark.parametrize("name", SQL_DEFINITIONS)


def make_query_checker(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), SQL_DEFINITIONS[name], data_dir
    )


def test_sample_tables(spark, for_each_name, name):
    for_each_name(make_query_checker(spark, sample_dir("sf0.01")))


def test_edge_case_tables(spark, awkward_dir, for_each_name, name):
    for_each_name(make_query_checker(spark, awkward_dir))


def test_large_table_code_paths(spark, awkward_dir, as_if_large, for_each_name, name):
    for_each_name(make_query_checker(spark, awkward_dir))
