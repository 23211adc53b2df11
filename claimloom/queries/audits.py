"""Data quality queries: key checks, duplicates, missing values, profiling and join reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.jobs.intake import validate_billing_lines
from claimloom.operators import keys, profile
from claimloom.operators.columns import union_with_label
from claimloom.operators.grain import repartition_for_grouping
from claimloom.plans import audits
from claimloom.plans.cleaning import clean_utilization
from claimloom.plans.summary import attach_services
from claimloom.queries.inputs import InputTables
from claimloom.schemas import (
    BILLING_LINE_KEY,
    DOCUMENTED_DIRECTORY_KEY,
    LOCATION_KEY,
    SERVICE_COUNT_COLUMNS,
)
from claimloom.scratch import new_scratch_path


def source_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source's expected primary key is unique and report duplicate counts."""
    inputs = InputTables(spark, data_dir)
    return audits.check_source_keys(
        inputs.directory, inputs.billing_lines, inputs.table("quality_raw")
    )


def whole_row_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source for exact duplicate rows, which rule out any primary key."""
    inputs = InputTables(spark, data_dir)
    tables = ("providers_raw", "utilization_raw", "quality_raw", "service_feed")
    checks = union_with_label(
        "table_name", {name: keys.check_key(inputs.table(name)) for name in tables}
    )
    return checks.withColumnsRenamed(
        {"distinct_keys": "distinct_rows", "is_unique": "key_possible"}
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated values of the directory's documented key."""
    return keys.duplicate_keys(
        InputTables(spark, data_dir).directory, DOCUMENTED_DIRECTORY_KEY
    )


def top_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most duplicated directory locations for manual review."""
    return keys.top_duplicates(InputTables(spark, data_dir).directory, LOCATION_KEY)


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, whether duplicate directory locations differ by nulls or by conflicting values."""
    return keys.diagnose_duplicates(
        InputTables(spark, data_dir).directory, LOCATION_KEY
    )


def summary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (clinician, practice, code) keys in the database summary, and their causes."""
    return audits.check_summary_key(InputTables(spark, data_dir).integer_summary)


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which combinations of up to three descriptive columns uniquely identify a billing line."""
    billing_lines = InputTables(spark, data_dir).table("utilization_raw")
    return keys.discover_keys(
        billing_lines, sorted(set(billing_lines.columns) - set(SERVICE_COUNT_COLUMNS))
    )


def dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether clinician, practice and procedure attributes are functionally dependent on their IDs."""
    inputs = InputTables(spark, data_dir)
    return audits.check_source_dependencies(inputs.directory, inputs.billing_lines)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each non-timestamp column of the event feed."""
    return profile.missing_counts(InputTables(spark, data_dir).feed)


def missing_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the directory's columns by their number of missing values."""
    return profile.rank_columns_by_missing(InputTables(spark, data_dir).directory)


def profile_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, distinct count and missing count of every directory column."""
    return profile.profile(InputTables(spark, data_dir).directory)


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, distinct count and missing count of the event feed's main columns."""
    columns = ["event_id", "service_at", "beneficiary_id", "npi", "billed_units"]
    return profile.profile(
        InputTables(spark, data_dir).feed,
        columns,
        ["min", "max", "count_distinct", "missing_cnt"],
    )


def profile_joined_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ID columns after joining locations to services, for comparison with the source profiles."""
    inputs = InputTables(spark, data_dir)
    joined = attach_services(inputs.providers, inputs.utilization)
    return profile.profile(
        joined,
        [
            "npi",
            "group_practice_pac_id",
            "zip_code",
            "hcpcs_code",
            "hcpcs_drug_indicator",
        ],
    )


def quality_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinicians with conflicting quality scores, along with their score range."""
    return audits.find_score_conflicts(
        InputTables(spark, data_dir).table("quality_raw")
    )


def practice_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each practice's stated members that are missing from the directory, and therefore from the dashboard."""
    return audits.check_practice_sizes(InputTables(spark, data_dir).directory)


def validate_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write billing lines as accepted or quarantined, and return the quarantined rows with their failure reasons."""
    validated = validate_billing_lines(
        InputTables(spark, data_dir).billing_lines,
        new_scratch_path(spark, "billing-lines"),
    )
    quarantined = validated.where(F.col("verdict") == "quarantine")
    return quarantined.select(
        *BILLING_LINE_KEY, "hcpcs_drug_indicator", "number_of_services", "reasons"
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data loss from casting IDs to integers: nulled alphanumeric codes, lost leading zeros and collisions."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_integer_casts(inputs.directory, inputs.billing_lines)


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched rows in the directory's joins to services and quality scores."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_directory_joins(
        inputs.providers, inputs.utilization, inputs.quality
    )


def orphan_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinicians whose services are dropped from the summary because they have no directory record."""
    inputs = InputTables(spark, data_dir)
    utilization = clean_utilization(
        repartition_for_grouping(inputs.billing_lines, ["npi", "hcpcs_code"])
    )
    return audits.orphan_services(inputs.directory, utilization)


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed volume with the dashboard, which repeats it per location and drops unlisted clinicians."""
    inputs = InputTables(spark, data_dir)
    return audits.reconcile_volume(
        inputs.providers, inputs.utilization, inputs.summary_of([])
    )
