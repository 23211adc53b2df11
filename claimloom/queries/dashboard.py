"""Dashboard queries for individual panels, individual pages and the full extract."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.serving import refresh_dashboard
from claimloom.operators.joins import materialize_distinct_keys, semi_join
from claimloom.plans import dashboard
from claimloom.plans.cleaning import clean_providers, clean_utilization
from claimloom.plans.summary import build_summary_slice
from claimloom.queries.inputs import InputTables
from claimloom.schemas import PROCEDURE_COLUMNS
from claimloom.scratch import materialize, new_scratch_path
from claimloom.sources.parquet import write_parquet


def procedure_mix_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each procedure per state."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.procedure_mix,
        "state",
        PROCEDURE_COLUMNS,
    )


def procedure_mix_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each procedure per ZIP code."""
    return _build_panel(
        InputTables(spark, data_dir), dashboard.procedure_mix, "zip", PROCEDURE_COLUMNS
    )


def procedure_mix_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each procedure per group practice."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.procedure_mix,
        "practice",
        PROCEDURE_COLUMNS,
    )


def drug_mix_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each drug per state."""
    return _build_panel(
        InputTables(spark, data_dir), dashboard.drug_mix, "state", PROCEDURE_COLUMNS
    )


def drug_mix_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each drug per ZIP code."""
    return _build_panel(
        InputTables(spark, data_dir), dashboard.drug_mix, "zip", PROCEDURE_COLUMNS
    )


def drug_mix_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each drug per group practice."""
    return _build_panel(
        InputTables(spark, data_dir), dashboard.drug_mix, "practice", PROCEDURE_COLUMNS
    )


def top_specialties_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties per state, ranked by number of billing clinicians."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.top_specialties,
        "state",
        ["primary_specialty"],
    )


def top_specialties_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties per ZIP code, ranked by number of billing clinicians."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.top_specialties,
        "zip",
        ["primary_specialty"],
    )


def top_specialties_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten specialties per group practice, ranked by number of billing clinicians."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.top_specialties,
        "practice",
        ["primary_specialty"],
    )


def top_schools_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten medical schools per state, ranked by number of billing clinicians."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.top_schools,
        "state",
        ["medical_school_name"],
    )


def top_schools_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten medical schools per ZIP code, ranked by number of billing clinicians."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.top_schools,
        "zip",
        ["medical_school_name"],
    )


def top_schools_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten medical schools per group practice, ranked by number of billing clinicians."""
    return _build_panel(
        InputTables(spark, data_dir),
        dashboard.top_schools,
        "practice",
        ["medical_school_name"],
    )


def lookup_state(spark: SparkSession, data_dir: str, state: str = "XA") -> DataFrame:
    """Return the dashboard page for a state: its procedure, drug, specialty and school panels."""
    return _build_page(InputTables(spark, data_dir), state=state)


def lookup_zip(
    spark: SparkSession, data_dir: str, zip_code: str = "00417"
) -> DataFrame:
    """Return the dashboard page for a five-character ZIP code, across all states it appears in."""
    return _build_page(InputTables(spark, data_dir), zip_code=zip_code)


def lookup_practice(
    spark: SparkSession, data_dir: str, practice: str = "0000004170"
) -> DataFrame:
    """Return the dashboard page for a group practice, across all of its names and addresses."""
    return _build_page(InputTables(spark, data_dir), practice=practice)


def lookup_practice_by_name(
    spark: SparkSession, data_dir: str, search: str = "Health"
) -> DataFrame:
    """Return the dashboard page for each group practice with any name containing ``search`` (case-insensitive)."""
    inputs = InputTables(spark, data_dir)
    practice_key = ["group_practice_pac_id"]
    name_matches = inputs.directory.where(
        dashboard.name_contains("organization_legal_name", search)
    )
    directory = semi_join(
        inputs.directory,
        materialize_distinct_keys(name_matches, practice_key),
        practice_key,
    )
    return dashboard.search_practice_pages(
        _summarize_directory_subset(inputs, directory, dashboard.SCOPES["practice"]),
        search,
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up procedure, drug and clinician totals at the national, state, ZIP code and practice levels."""
    columns = [*dashboard.GEOGRAPHY_LEVELS["practice"], "hcpcs_drug_indicator"]
    return dashboard.geography_rollup(InputTables(spark, data_dir).summary_of(columns))


def state_vs_national_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's procedure and drug mix with the national mix to show overrepresented codes."""
    columns = ["state", "hcpcs_code", "hcpcs_drug_indicator"]
    return dashboard.state_vs_national_mix(
        InputTables(spark, data_dir).summary_of(columns)
    )


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary, rebuild the full dashboard extract from it and return the extract."""
    summary_path = new_scratch_path(spark, "summary")
    write_parquet(InputTables(spark, data_dir).summary, summary_path)
    return refresh_dashboard(spark, summary_path, new_scratch_path(spark, "dashboard"))


def _build_panel(
    inputs: InputTables,
    panel_fn: Callable[[DataFrame, str], DataFrame],
    scope: str,
    columns: Sequence[str],
) -> DataFrame:
    return panel_fn(inputs.summary_of([*dashboard.SCOPES[scope], *columns]), scope)


def _build_page(inputs: InputTables, **scope_filters: str) -> DataFrame:
    return dashboard.build_panels(
        _summarize_directory_subset(
            inputs, dashboard.filter_by_scope(inputs.directory, **scope_filters)
        )
    )


def _summarize_directory_subset(
    inputs: InputTables, directory: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Summarize a directory subset, filtering billing lines before cleaning so the cost scales with the subset."""
    utilization = clean_utilization(
        semi_join(
            inputs.billing_lines, materialize_distinct_keys(directory, ["npi"]), ["npi"]
        )
    )
    return materialize(
        build_summary_slice(
            clean_providers(directory),
            utilization,
            [*columns, *dashboard.PANEL_INPUT_COLUMNS],
        )
    )
