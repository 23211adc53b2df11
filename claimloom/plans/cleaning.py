"""Deduplicate or aggregate each source to its grain, and derive the per-clinician facts shared by reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import to_number, sum_where
from claimloom.operators.columns import normalize_columns, union_by_name
from claimloom.operators.grain import merge_duplicates, dedupe, aggregate_to_grain
from claimloom.schemas import (
    HEADER_ALIASES,
    HOSPITAL_NAME_COLUMNS,
    HOSPITAL_CCN_COLUMNS,
    LOCATION_ATTRIBUTES,
    LOCATION_KEY,
    SERVICE_COUNT_COLUMNS,
    SERVICE_LABEL_COLUMNS,
)


def standardize_column_names(raw: DataFrame) -> DataFrame:
    """Rename source columns to the library's canonical names, regardless of header case and spacing."""
    return normalize_columns(raw, HEADER_ALIASES)


def clean_providers(raw: DataFrame) -> DataFrame:
    """Deduplicate the directory to one row per location.

    The directory lists a location several times, with and without a phone number or a suite. Dropping
    the duplicates would lose those details, so they are merged column by column.
    """
    return merge_duplicates(
        standardize_column_names(raw), LOCATION_KEY, LOCATION_ATTRIBUTES
    )


def clean_utilization(raw: DataFrame) -> DataFrame:
    """Aggregate to one row per clinician and code, summing services and patients across places of service."""
    return aggregate_to_grain(
        standardize_column_names(raw),
        ["npi", "hcpcs_code"],
        maxes=SERVICE_LABEL_COLUMNS,
        sums=SERVICE_COUNT_COLUMNS,
    )


def clean_quality(raw: DataFrame) -> DataFrame:
    """Return each clinician's highest quality score, or null if none of their scores is numeric."""
    return merge_duplicates(
        parse_scores(standardize_column_names(raw)), ["npi"], ["final_mips_score"]
    )


def select_best_quality_records(raw: DataFrame) -> DataFrame:
    """Return the full record for each score selected by :func:`clean_quality`, including who reported it."""
    return dedupe(
        parse_scores(standardize_column_names(raw)),
        ["npi"],
        prefer=["final_mips_score"],
    )


def parse_scores(df: DataFrame) -> DataFrame:
    """Parse ``final_mips_score`` from string to double."""
    return df.withColumn(
        "final_mips_score", to_number("final_mips_score").cast("double")
    )


def get_billed_services(utilization: DataFrame) -> DataFrame:
    """Keep rows with a positive service count and add ``volume``, that count rounded up to whole events."""
    return utilization.where(F.col("number_of_services") > 0).withColumn(
        "volume", F.ceil("number_of_services")
    )


def compute_clinician_volumes(utilization: DataFrame) -> DataFrame:
    """Return the total ``volume`` of each clinician with billed services."""
    return (
        get_billed_services(utilization)
        .groupBy("npi")
        .agg(F.sum("volume").alias("volume"))
    )


def compute_clinician_metrics(utilization: DataFrame, quality: DataFrame) -> DataFrame:
    """Return each clinician's total ``volume`` and score in one row, so reports need only one join for both."""
    facts = union_by_name(
        get_billed_services(utilization).select("npi", "volume"), quality
    )
    return facts.groupBy("npi").agg(
        sum_where("volume").alias("volume"),
        F.max("final_mips_score").alias("final_mips_score"),
    )


def get_clinician_specialties(directory: DataFrame) -> DataFrame:
    """Return one non-null ``primary_specialty`` per clinician, resolving conflicts with the maximum value."""
    return merge_duplicates(
        directory.select("npi", "primary_specialty").dropna(), ["npi"]
    )


def get_practice_members(directory: DataFrame) -> DataFrame:
    """Return the distinct (group practice, clinician) pairs."""
    return directory.select("group_practice_pac_id", "npi").dropna().distinct()


def unpivot_hospital_affiliations(directory: DataFrame) -> DataFrame:
    """Unpivot non-null affiliations into rows of ``npi``, ``ccn`` and ``hospital_name``, keeping duplicates."""
    affiliations = [
        F.struct(F.col(ccn_col).alias("ccn"), F.col(name_col).alias("hospital_name"))
        for ccn_col, name_col in zip(HOSPITAL_CCN_COLUMNS, HOSPITAL_NAME_COLUMNS)
    ]
    return directory.select("npi", F.inline(F.array(*affiliations))).dropna(
        subset=["npi", "ccn"]
    )
