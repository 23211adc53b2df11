"""Tests for the built-in queries against their DuckDB reference SQL, on sample, edge-case and empty tables."""

import importlib

import pytest

from claimloom.queries.catalog import discover_queries

QUERIES = discover_queries()
# These queries have no exact expected result. Dedicated tests validate them against brute force or held-out data.
QUERIES_WITHOUT_SQL = {
    *(
        "approx_profile",
        "approx_patients_by_area",
        "approx_service_quantiles",
        "approx_frequent_keys",
    ),
    *("predict_specialty", "impute_quality_scores", "cluster_practice_mix"),
}


def get_reference_sql(query_name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"approx_profile"}))
def test_query_without_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, odd_dir, name
):
    empty_df = QUERIES[name](spark, empty_dir)
    assert empty_df.isEmpty()
    non_empty_df = QUERIES[name](spark, odd_dir)
    assert non_empty_df.dtypes == empty_df.dtypes
    assert non_empty_df.collect()
