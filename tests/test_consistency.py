"""Reconciliation tests for queries that compute the same metrics in different ways."""

from functools import cache

import pytest
from pyspark.sql import functions as F
from claimloom.queries.catalog import discover_queries
from claimloom.scratch import materialize


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    return cache(lambda name: materialize(discover_queries()[name](spark, odd_dir)))


def sum_column(df, column: str):
    return df.agg(F.sum(column)).first()[0]


def test_total_volume_reconciles_across_reports(result):
    reported_volume = sum_column(result("summary_weighted"), "number_procedures")
    assert (
        sum_column(result("volume_reconciliation"), "reported_volume")
        == reported_volume
    )
    assert (
        sum_column(result("allocated_volume_by_state"), "reported_volume")
        == reported_volume
    )
    level_totals_df = (
        result("geography_rollup")
        .groupBy("level")
        .agg(F.sum(F.col("n_procedures") + F.col("n_drugs")))
    )
    assert dict(level_totals_df.collect()) == dict.fromkeys(
        ["nation", "state", "zip", "practice"], reported_volume
    )

    matched_volume = sum_column(
        result("volume_reconciliation").where("n_locations > 0"), "billed_volume"
    )
    assert sum_column(
        result("allocated_volume_by_state"), "allocated_volume"
    ) == pytest.approx(matched_volume)
    orphan_volume = sum_column(result("orphan_services"), "lost_events")
    assert matched_volume + orphan_volume == result("expand_services_serial").count()


def test_audit_counts_match_query_results(result):
    services_audit_df = result("join_audit").where("join_name = 'services'")
    assert (
        sum_column(services_audit_df, "joined_rows")
        == result("attach_services").count()
    )
    key_check_df = result("source_checks_job").where(
        "check_name = 'providers_documented'"
    )
    assert sum_column(key_check_df, "nonunique_rows") == sum_column(
        result("duplicate_keys"), "n_rows"
    )
