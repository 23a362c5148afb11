"""Every job with result SQL returns the same rows as DuckDB over the same tables."""

import pytest
from compare import compare
from registry import job

from rillet.plans.result_sql import names_with_result_sql, result_sql

NAMES = names_with_result_sql()
JSON_COLUMNS = ("record",)


@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql_sf001(spark, sf001, name):
    diff = compare(job(name)(spark, sf001), sf001, result_sql(name), JSON_COLUMNS)
    assert diff is None, diff


@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql_odd_rows(spark, odd, name):
    diff = compare(job(name)(spark, odd), odd, result_sql(name), JSON_COLUMNS)
    assert diff is None, diff
