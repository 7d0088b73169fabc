"""Every report that has a SQL statement of its result equals DuckDB's answer to it."""

import pytest

from compare import assert_same_rows, duckdb_result
from hashtide.plans import reference_sql, reference_sql_names
from hashtide.plans.catalog import REPORTS

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(REPORTS[name](spark, sf001), duckdb_result(reference_sql(name), sf001))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(REPORTS[name](spark, odd_dir), duckdb_result(reference_sql(name), odd_dir))


@pytest.mark.parametrize("name", ["language_volume", "micro_batch_sizes", "window_volumes", "filter_match_counts", "fm_ranks"])
def test_same_results_without_ansi_mode(spark, odd_dir, name):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(REPORTS[name](spark, odd_dir), duckdb_result(reference_sql(name), odd_dir))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
