"""Run every query on sample data containing nulls, duplicate rows and duplicate keys."""

from pathlib import Path

import pytest

from termweave.cli import QUERIES
from tests.support import assert_matches_sql, sample_dir
from tests.test_sql_definitions import SQL_DEFINITIONS


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_nulls_and_duplicates(spark, for_each_name, name):
    data_dir = sample_dir("odd")
    if not Path(data_dir).is_dir():
        pytest.skip("the sample folder has no odd tables")

    @for_each_name
    def check(name):
        result_df = QUERIES[name](spark, data_dir)
        if name in SQL_DEFINITIONS:
            assert_matches_sql(result_df, SQL_DEFINITIONS[name], data_dir)
        else:
            assert result_df.collect()
