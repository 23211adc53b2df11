"""Data quality checks that report source errors and issues that cleaning and joining would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import is_valid_npi
from claimloom.functions.numbers import to_integer, to_number, sum_where
from claimloom.operators.columns import union_with_label, union_by_name
from claimloom.operators.joins import join_audit, lookup_join
from claimloom.operators.keys import (
    check_functional_dependencies,
    check_key,
    duplicate_keys,
)
from claimloom.operators.profile import profile_cast_losses
from claimloom.operators.salting import salted_lookup_join
from claimloom.plans.cleaning import clean_providers, parse_scores
from claimloom.schemas import (
    ADDRESS_COLUMNS,
    BILLING_LINE_KEY,
    DOCUMENTED_DIRECTORY_KEY,
    INTEGER_ATTRIBUTE_TYPES,
    INTEGER_ID_TYPES,
    LOCATION_KEY,
    SERVICE_COUNT_COLUMNS,
    SUMMARY_ID_COLUMNS,
)

# Expected functional dependencies, as (identifier, attribute) pairs.
DIRECTORY_DEPENDENCIES = (
    ("npi", "medical_school_name"),
    ("npi", "graduation_year"),
    ("npi", "primary_specialty"),
    ("group_practice_pac_id", "organization_legal_name"),
    ("group_practice_pac_id", "number_of_group_practice_members"),
    ("hospital_affiliation_ccn_1", "hospital_affiliation_lbn_1"),
)
BILLING_DEPENDENCIES = (
    ("hcpcs_code", "hcpcs_description"),
    ("hcpcs_code", "hcpcs_drug_indicator"),
)


def check_source_keys(
    directory: DataFrame, billing_lines: DataFrame, quality_records: DataFrame
) -> DataFrame:
    """Check the candidate keys of the raw sources. Violations are reported as rows rather than raised."""
    checks = {
        "providers_location": check_key(directory, LOCATION_KEY),
        "providers_documented": check_key(directory, DOCUMENTED_DIRECTORY_KEY),
        "providers_cleaned": check_key(clean_providers(directory), LOCATION_KEY),
        "utilization_code": check_key(billing_lines, ["npi", "hcpcs_code"]),
        "utilization_documented": check_key(billing_lines, BILLING_LINE_KEY),
        "quality_npi": check_key(quality_records, ["npi"]),
    }
    return union_with_label("check_name", checks)


def check_source_dependencies(
    directory: DataFrame, billing_lines: DataFrame
) -> DataFrame:
    """Check that clinician, practice and procedure attributes are functionally dependent on their identifiers."""
    return union_by_name(
        check_functional_dependencies(directory, DIRECTORY_DEPENDENCIES),
        check_functional_dependencies(billing_lines, BILLING_DEPENDENCIES),
    )


def audit_integer_casts(directory: DataFrame, billing_lines: DataFrame) -> DataFrame:
    """Measure the data lost by casting raw strings to the integer types of the database's summary table."""
    target_types = {**INTEGER_ID_TYPES, **INTEGER_ATTRIBUTE_TYPES}
    code_types = {"hcpcs_code": target_types.pop("hcpcs_code")}
    return union_by_name(
        profile_cast_losses(billing_lines, code_types),
        profile_cast_losses(directory, target_types),
    )


def audit_directory_joins(
    providers: DataFrame, utilization: DataFrame, quality: DataFrame
) -> DataFrame:
    """Reconcile row counts for the directory's joins to services and to quality scores."""
    right_tables = {"services": utilization, "quality": quality}
    audits = {
        name: join_audit(providers, right, ["npi"])
        for name, right in right_tables.items()
    }
    return union_with_label("join_name", audits)


def flag_billing_errors(billing_lines: DataFrame) -> DataFrame:
    """Add ``reasons`` to each billing line: a comma-separated list of failed rules, empty for a valid line."""
    duplicates = duplicate_keys(billing_lines, BILLING_LINE_KEY).withColumnRenamed(
        "n_rows", "_repeats"
    )
    rules = {
        "bad_npi": is_valid_npi(F.col("npi")),
        "no_code": F.col("hcpcs_code") != "",
        "bad_flag": F.col("hcpcs_drug_indicator").isin("Y", "N"),
        "bad_services": to_number("number_of_services") > 0,
        "repeated_key": F.col("_repeats").isNull(),
    }
    violations = [
        F.when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    ]
    joined = salted_lookup_join(
        billing_lines,
        duplicates,
        BILLING_LINE_KEY,
        spread_by=SERVICE_COUNT_COLUMNS,
        nulls_match=True,
    )
    return joined.withColumn("reasons", F.concat_ws(",", *violations)).drop("_repeats")


def orphan_services(directory: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return billing clinicians missing from the directory, their lost events, and whether a trimmed NPI matches."""
    services = F.col("number_of_services")
    billing_totals = utilization.groupBy("npi").agg(
        F.count("*").alias("n_codes"),
        sum_where(F.ceil(services), where=services > 0).alias("lost_events"),
    )
    # Avoid an anti join: Spark would push it below the aggregation, where it would sort every billing line.
    directory_npis = directory.select("npi").distinct().withColumn("known", F.lit(True))
    orphans = lookup_join(billing_totals, directory_npis, ["npi"]).where(
        F.col("known").isNull()
    )
    trimmed_npis = (
        directory.select(F.trim("npi").alias("trimmed"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    joined = lookup_join(
        orphans.withColumn("trimmed", F.trim("npi")), trimmed_npis, ["trimmed"]
    )
    return joined.select(
        *billing_totals.columns,
        F.col("listed").isNotNull().alias("matches_when_trimmed")
    )


def reconcile_volume(
    providers: DataFrame, utilization: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compare billed volume with the summary's volume, grouped by the number of locations per clinician."""
    services = F.col("number_of_services")
    combined = union_by_name(
        providers.where(F.col("npi").isNotNull()).select(
            "npi", F.lit(1).alias("location")
        ),
        utilization.where(services > 0).select("npi", F.ceil(services).alias("billed")),
        summary.select("npi", F.col("number_procedures").alias("reported")),
    )
    clinician_totals = combined.groupBy("npi").agg(
        F.count("location").alias("n_locations"),
        sum_where("billed").alias("billed"),
        sum_where("reported").alias("reported"),
    )
    return (
        clinician_totals.where((F.col("billed") > 0) | (F.col("reported") > 0))
        .groupBy("n_locations")
        .agg(
            F.count("*").alias("n_clinicians"),
            F.sum("billed").alias("billed_volume"),
            F.sum("reported").alias("reported_volume"),
            (F.sum("reported") - F.sum("billed")).alias("difference"),
        )
    )


def find_score_conflicts(quality_records: DataFrame) -> DataFrame:
    """Return clinicians with conflicting quality scores, for whom it matters which record deduplication keeps."""
    scores = parse_scores(quality_records).dropna(subset=["npi", "final_mips_score"])
    score_ranges = scores.groupBy("npi").agg(
        F.count("*").alias("n_scores"),
        F.min("final_mips_score").alias("lowest_score"),
        F.max("final_mips_score").alias("highest_score"),
    )
    return score_ranges.where(F.col("lowest_score") < F.col("highest_score"))


def check_practice_sizes(directory: DataFrame) -> DataFrame:
    """Compare each practice's stated member count with its number of distinct clinicians in the directory."""
    stated_members = to_integer("number_of_group_practice_members", "int")
    practices = directory.where(F.col("group_practice_pac_id").isNotNull()).groupBy(
        "group_practice_pac_id"
    )
    sizes = practices.agg(
        F.max(stated_members).alias("stated_members"),
        F.count_distinct("npi").alias("listed_members"),
    )
    return sizes.withColumn(
        "unlisted_members", F.col("stated_members") - F.col("listed_members")
    )


def check_summary_key(summary: DataFrame) -> DataFrame:
    """Return duplicate (clinician, practice, code) keys in the summary, with counts that show the likely causes."""
    key_stats = summary.groupBy(*SUMMARY_ID_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*ADDRESS_COLUMNS)).alias("n_addresses"),
        # A second count_distinct would triple the rows and add a shuffle. The set is bounded by the code catalog.
        F.size(F.collect_set("hcpcs_description"))
        .cast("bigint")
        .alias("n_descriptions"),
        F.sum("number_procedures").alias("number_procedures"),
    )
    return key_stats.where(F.col("n_rows") > 1)
