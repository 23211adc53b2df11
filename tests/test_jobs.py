"""Tests for the persisted output and rerun behavior of the serving, intake and update jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimloom.jobs import intake, serving
from claimloom.plans import star
from claimloom.plans.dashboard import build_panels, filter_by_scope
from claimloom.queries import dashboard_sql
from claimloom.queries.inputs import InputTables
from claimloom.scratch import materialize
from tests.compare import assert_matches_sql, to_multiset, get_physical_plan
from tests.made_up import SOURCE_SCHEMAS, at, table


@pytest.fixture(scope="module")
def odd(spark, odd_dir) -> InputTables:
    return InputTables(spark, odd_dir)


@pytest.fixture(scope="module")
def summary(odd):
    return materialize(odd.summary)


def test_summary_by_state_is_overwritten_sorted_and_partition_pruned(
    spark, summary, odd_dir, tmp_path
):
    serving.write_summary_by_state(
        summary.withColumn("state", F.lit("earlier")), str(tmp_path)
    )
    assert (
        serving.write_summary_by_state(summary, str(tmp_path)).count()
        == summary.count()
    )
    assert not (tmp_path / "state=earlier").exists()
    for file in tmp_path.glob("*/*.parquet"):
        arrow_table = pq.ParquetFile(file).read(["zip_code", "private_practice_name"])
        assert arrow_table == arrow_table.sort_by(
            [(name, "ascending") for name in arrow_table.column_names],
            null_placement="at_start",
        )

    state_df = filter_by_scope(serving.read_summary(spark, str(tmp_path)), state="XA")
    assert "= XA)]" in get_physical_plan(state_df).partition("PartitionFilters")[2]
    assert_matches_sql(build_panels(state_df), odd_dir, dashboard_sql.LOOKUP_STATE)


def test_numeric_state_partition_values_are_read_as_strings(spark, summary, tmp_path):
    serving.write_summary_by_state(summary.where("state = '01'"), str(tmp_path))
    assert set(
        to_multiset(serving.read_summary(spark, str(tmp_path)).select("state"))
    ) == {("01",)}


def test_extract_is_partitioned_by_scope_and_panel(spark, summary, tmp_path):
    summary.write.parquet(f"{tmp_path}/summary")
    serving.refresh_dashboard(spark, f"{tmp_path}/summary", f"{tmp_path}/extract")
    assert len(list(tmp_path.glob("extract/scope=*/panel=*"))) == 12


def test_star_schema_is_lossless_and_has_unique_dimension_keys(summary, tmp_path):
    tables = serving.write_star_schema(summary, str(tmp_path))
    assert to_multiset(star.denormalize_star_schema(tables)) == to_multiset(summary)
    for name in star.DIMENSIONS:
        assert (
            tables[name].select(f"{name}_key").dropna().distinct().count()
            == tables[name].count()
        )


def test_star_schema_raises_on_surrogate_key_collision(summary, tmp_path, monkeypatch):
    monkeypatch.setattr(star, "content_key", lambda columns: F.hash(columns[0]))
    with pytest.raises(RuntimeError, match="do not join back"):
        serving.write_star_schema(summary, str(tmp_path))


def test_union_of_accepted_and_quarantined_lines_equals_input(spark, odd, tmp_path):
    intake.validate_billing_lines(odd.billing_lines, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/verdict={verdict}")
        for verdict in ("accepted", "quarantine")
    )
    assert to_multiset(accepted_df.drop("reasons")) + to_multiset(
        quarantined_df.drop("reasons")
    ) == to_multiset(odd.billing_lines)


def test_reloading_file_replaces_previous_version(spark, tmp_path):
    def load_files(**files: list[str]):
        lines = [
            (file_name, line_no, text)
            for file_name, file_lines in files.items()
            for line_no, text in enumerate(file_lines, 1)
        ]
        return to_multiset(
            intake.load_extracts(
                table(spark, SOURCE_SCHEMAS["extract_lines"], lines),
                "quality",
                str(tmp_path),
            )
        )

    def read_rejections(table_name: str, *columns: str):
        return to_multiset(
            intake.get_intake_table(spark, str(tmp_path), table_name)
            .read()
            .select(*columns)
        )

    valid_header_file = ["Final MIPS Score,NPI", "80,1", "80,1", '"9,2']
    invalid_header_file = ["NPI,Score", "3,70"]
    for _ in range(2):
        assert load_files(
            quality_a=valid_header_file, quality_b=invalid_header_file
        ) == {("quality_a", "1", "80"): 2}
    assert read_rejections(
        "rejected_files", "file_name", "missing_columns"
    ) == to_multiset([("quality_b", "final_mips_score")])

    corrected = load_files(quality_b=["NPI,Final MIPS Score", "3,70"])
    assert corrected == {("quality_a", "1", "80"): 2, ("quality_b", "3", "70"): 1}
    assert read_rejections("rejected_files", "file_name") == to_multiset([])
    assert read_rejections(
        "faulty_lines", "file_name", "line_no", "reason"
    ) == to_multiset([("quality_a", 4, "bad_quotes")])
