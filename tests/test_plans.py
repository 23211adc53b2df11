"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest
from claimloom.plans import star
from claimloom.plans.dashboard import build_dashboard_extract
from claimloom.plans.summary import join_quality_scores, count_events
from claimloom.queries.catalog import discover_queries
from claimloom.queries.inputs import InputTables
from claimloom.schemas import SUMMARY_KEY
from claimloom.session import session_settings
from claimloom.sources.parquet import write_parquet
from tests.compare import to_multiset, get_physical_plan
from tests.made_up import table


@pytest.fixture
def plan_of(spark, spread_out, odd_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield lambda query_name: get_physical_plan(
            discover_queries()[query_name](spark, odd_dir)
        )


def get_scanned_columns(plan: str) -> set[str]:
    return {
        column
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for column in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name",
    [
        *(
            "summary_with_quality",
            "expand_services_serial",
            "enrich_events_with_quality",
            "sql_over_views",
        ),
        *(
            "procedure_mix_zip",
            "top_schools_practice",
            "geography_rollup",
            "state_vs_national_mix",
        ),
        *(
            "hospital_summary",
            "practice_scorecard",
            "orphan_services",
            "profile_providers",
            "validate_extract_files",
        ),
    ],
)
def test_query_runs_in_jvm_and_broadcasts_only_bounded_results(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|ExistingRDD|Cartesian|NestedLoop", plan)
    assert plan.count("BroadcastExchange") == plan.count("TakeOrderedAndProject")


def test_ranking_prunes_columns_and_limits_groups_before_shuffle(plan_of):
    plan = plan_of("top_schools_state")
    location_columns = {
        "npi",
        "group_practice_pac_id",
        "line_1_street_address",
        "city",
        "state",
        "zip_code",
    }
    billing_columns = {
        "national_provider_identifier",
        "hcpcs_code",
        "number_of_services",
    }
    assert get_scanned_columns(plan) == location_columns | billing_columns | {
        "medical_school_name"
    }
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_wide_summary_is_not_shuffled_after_join(plan_of):
    assert "Exchange" not in plan_of("summary_weighted").partition("SortMergeJoin")[0]


def test_expanded_rows_are_not_shuffled(plan_of):
    assert "Exchange" not in plan_of("expand_services_serial").partition("Generate")[0]


def test_header_filter_is_pushed_down_before_line_parsing(plan_of):
    plan = plan_of("normalize_extract_headers")
    assert re.search(r"PushedFilters: .*EqualTo\(line_no,1\)", plan)
    assert not re.search("Filter .*regexp_extract_all", plan)


def test_profile_scans_table_once(plan_of):
    assert plan_of("profile_providers").count("FileScan") == 1


def test_quality_join_is_eliminated_when_score_is_unused(spark, odd_dir):
    inputs = InputTables(spark, odd_dir)
    assert "Join" not in get_physical_plan(
        join_quality_scores(inputs.feed, inputs.quality).drop("final_mips_score")
    )


def test_summary_scans_billing_lines_once_and_counts_hot_keys_once(
    spark, spread_out, odd_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        summary_df = discover_queries()["summary_weighted"](spark, odd_dir)
        summary_df.collect()
        plan = get_physical_plan(summary_df)
    assert len(re.findall("FileScan .*utilization_raw", plan)) == 1
    assert (
        len(re.findall("FileScan .*providers_raw", plan)) <= 2
        and plan.count("TakeOrderedAndProject") <= 1
    )


def test_rankings_aggregate_to_clinician_grain_before_exploding_per_page(
    spark, odd_dir, tmp_path
):
    plan = get_physical_plan(
        build_dashboard_extract(
            write_parquet(InputTables(spark, odd_dir).summary, str(tmp_path))
        )
    )
    pre_explode_plan = plan.rpartition("Generate explode")[2]
    assert "HashAggregate" in pre_explode_plan and "hcpcs_code" not in pre_explode_plan


def test_count_events_does_not_shuffle_wide_columns_per_code(spark):
    variants = [
        {"npi": "1", "city": "X"},
        {"npi": "1", "state": "X"},
        {"hcpcs_description": "Y"},
        {"city": ""},
        {},
    ]
    events_df = table(
        spark, SUMMARY_KEY, [*variants, *variants[:3], {"hcpcs_drug_indicator": "Y"}]
    )
    counts_df = count_events(events_df)
    assert to_multiset(counts_df) == to_multiset(
        (*event, n) for event, n in to_multiset(events_df).items()
    )
    assert not re.search(
        "Exchange hashpartitioning.*hcpcs_code.*medical_school_name",
        get_physical_plan(counts_df),
    )


@pytest.mark.parametrize("name", ["summary_weighted", "summary_with_quality"])
def test_duplicate_locations_are_merged_without_extra_shuffle(plan_of, name):
    assert not re.search(
        "Exchange hashpartitioning.*medical_school_name", plan_of(name)
    )


def test_key_check_shuffles_joined_rows_once(plan_of):
    post_join_plan = plan_of("summary_key_check").partition("SortMergeJoin")[0]
    assert post_join_plan.count("Exchange") == 1 and "Expand" not in post_join_plan


def test_orphan_aggregation_partition_count_scales_with_billing_lines(
    spark, odd_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("claimloom.operators.grain.ROWS_PER_TASK", 1)
    n_lines = InputTables(spark, odd_dir).billing_lines.count()
    plan = plan_of("orphan_services")
    assert re.search(rf"hashpartitioning\(npi#\d+, hcpcs_code#\d+, {n_lines}\)", plan)
    assert "Aggregate" not in plan.rpartition("SortMergeJoin")[0]


def test_denormalizing_star_schema_broadcasts_small_dimensions(
    spark, spread_out, odd_dir, tmp_path
):
    tables = star.build_star_schema(
        write_parquet(InputTables(spark, odd_dir).summary, str(tmp_path))
    )
    assert (
        get_physical_plan(star.denormalize_star_schema(tables)).count(
            "BroadcastHashJoin"
        )
        == 3
    )


def test_dashboard_extract_does_not_shuffle_descriptions(
    spark, spread_out, odd_dir, tmp_path
):
    plan = get_physical_plan(
        build_dashboard_extract(
            write_parquet(InputTables(spark, odd_dir).summary, str(tmp_path))
        )
    )
    assert not re.search(
        "Exchange hashpartitioning.*hcpcs_description|SortMergeJoin", plan
    )
