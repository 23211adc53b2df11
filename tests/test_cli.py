"""End-to-end tests for the command-line interface."""

import shutil

import pyarrow.parquet as pq
import pytest

from claimloom.cli import CLI, main
from tests.made_up import SOURCE_SCHEMAS, make_arrow_table, at, write_sample_csvs


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and, with ``return_rows=True``, returns its output rows."""

    def run_command(*args, return_rows: bool = False) -> list[dict] | None:
        output_dir = tmp_path_factory.mktemp("report")
        main(
            [
                str(arg)
                for arg in (*args, *(["--output", output_dir] if return_rows else []))
            ]
        )
        return pq.read_table(output_dir).to_pylist() if return_rows else None

    return run_command


@pytest.mark.parametrize("name", CLI.commands)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"claimloom {name}" in capsys.readouterr().out


def test_pipeline_from_source_csvs_to_dashboard_page(run, tmp_path):
    csv_paths = write_sample_csvs(tmp_path)
    run("seed", csv_paths.providers, csv_paths.utilization, tmp_path / "events")
    run(
        "summarize",
        tmp_path / "events",
        csv_paths.quality,
        tmp_path / "summary",
        "--text-ids",
    )
    run("by-state", tmp_path / "summary", tmp_path / "by-state")
    page = run("page", tmp_path / "by-state", "--practice", "20", return_rows=True)
    assert {(row["panel"], row["hcpcs_code"], row["n"]) for row in page} == {
        ("procedure", "99213", 3),
        ("drug", "J1100", 2),
    }


def test_check_key_profile_and_sql_accept_csv_input(run, tmp_path, capsys):
    billing_path = write_sample_csvs(tmp_path).utilization
    assert (
        run("check-key", billing_path, "--key", "npi", "hcpcs_code", return_rows=True)[
            0
        ]["nonunique_rows"]
        == 2
    )
    assert run(
        "profile", billing_path, "--columns", "npi", "--stats", "max", return_rows=True
    ) == [{"summary": "max", "npi": "9"}]
    run(
        "sql",
        "SELECT sum(lenient_number(number_of_services)) FROM util",
        "--views",
        f"util={billing_path}",
    )
    assert "13.2" in capsys.readouterr().out


def test_invalid_input_exits_with_readable_error(run, tmp_path):
    csv_paths = write_sample_csvs(tmp_path)
    with pytest.raises(
        SystemExit, match="claimloom seed: .*quality_raw.csv lacks required columns"
    ):
        run("seed", csv_paths.providers, csv_paths.quality, tmp_path / "events")


@pytest.mark.parametrize(
    "name, sources",
    [
        ("stream-daily", []),
        ("stream-visits", []),
        ("stream-health", ["providers_raw"]),
        ("stream-summary", ["providers_raw", "quality_raw"]),
    ],
)
def test_stream_without_input_returns_empty_table(
    run, odd_dir, tmp_path, name, sources
):
    (tmp_path / "inbox").mkdir()
    paths = [f"{odd_dir}/{source}.parquet" for source in sources]
    assert (
        run(name, tmp_path / "inbox", *paths, tmp_path / "table", return_rows=True)
        == []
    )


def test_billing_restatement_propagates_to_stored_summary(run, tmp_path):
    csv_paths = write_sample_csvs(tmp_path)
    log_path = tmp_path / "log.parquet"

    def apply_restatement(update_id: int, number_of_services: str) -> list[tuple]:
        change = (
            update_id,
            at(update_id),
            "upsert",
            "2",
            "O",
            "00100",
            "anesthesia",
            "N",
            number_of_services,
            None,
        )
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["utilization_updates"], [change]), log_path
        )
        run("update-billing", csv_paths.utilization, log_path, tmp_path / "billing")
        changed_rows = run(
            "update-summary",
            csv_paths.providers,
            tmp_path / "billing",
            log_path,
            tmp_path / "summary",
            return_rows=True,
        )
        return [
            (row["npi"], row["old_procedures"], row["new_procedures"], row["change"])
            for row in changed_rows
        ]

    assert apply_restatement(1, "3") == []
    assert apply_restatement(2, "4.5") == [("2", 6, 10, "changed")]


def test_directory_change_propagates_to_dashboard_page(run, tmp_path):
    csv_paths, log_path, directory_path, summary_path = write_sample_csvs(tmp_path), *(
        tmp_path / name for name in ("log", "d", "s")
    )

    def apply_change_and_read_page(update_id: int, change_type: str) -> set[tuple]:
        location = {
            "npi": "9",
            "group_practice_pac_id": "30",
            "organization_legal_name": "New Clinic",
        }
        change = {
            "update_id": update_id,
            "changed_at": at(update_id),
            "change_type": change_type,
            **location,
        }
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["provider_updates"], [change]), log_path
        )
        run("update-directory", csv_paths.providers, log_path, directory_path)
        run(
            "update-summary",
            directory_path,
            csv_paths.utilization,
            log_path,
            summary_path,
        )
        page = run("page", summary_path, "--practice-name", "new", return_rows=True)
        return {
            (row["group_practice_pac_id"], row["hcpcs_code"], row["n"]) for row in page
        }

    assert apply_change_and_read_page(1, "delete") == set()
    assert apply_change_and_read_page(2, "upsert") == {("30", "99213", 7)}


def test_load_extracts_reports_rejected_files(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "quality_1.csv").write_text("NPI,Score\n1,80\n")
    rejected = run(
        "load-extracts",
        "quality",
        tmp_path / "in",
        tmp_path / "table",
        return_rows=True,
    )
    assert [(row["file_name"], row["status"]) for row in rejected] == [
        ("quality_1.csv", "missing_columns")
    ]
