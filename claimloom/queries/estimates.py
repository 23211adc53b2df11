"""Low-cost, sketch-based approximations for tables too large to profile exactly every day."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import sketches
from claimloom.operators.columns import union_with_label
from claimloom.plans.cleaning import get_billed_services
from claimloom.plans.patients import patient_sketches, estimate_patients_by_area
from claimloom.queries.inputs import InputTables
from claimloom.scratch import new_scratch_path
from claimloom.sources.parquet import write_parquet


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the large tables: value count, missing count and approximate distinct count."""
    inputs = InputTables(spark, data_dir)
    table_names = ("providers_raw", "utilization_raw", "service_feed")
    return union_with_label(
        "table_name",
        {name: sketches.approx_profile(inputs.table(name)) for name in table_names},
    )


def approx_patients_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a patient sketch per ZIP code, then estimate patient counts at the ZIP code, state and national levels."""
    zip_sketches = write_parquet(
        patient_sketches(InputTables(spark, data_dir).feed),
        new_scratch_path(spark, "patient-sketches"),
    )
    return estimate_patients_by_area(zip_sketches)


def approx_service_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of services per clinician for each HCPCS code."""
    billed_services = get_billed_services(InputTables(spark, data_dir).utilization)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = sketches.approx_quantiles(
        billed_services, ["hcpcs_code"], "number_of_services", quantiles
    )
    return estimates.withColumnRenamed("max_value", "max_services")


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the HCPCS codes, clinicians and practices that each account for roughly 1% or more of the event feed."""
    return sketches.frequent_values(
        InputTables(spark, data_dir).feed,
        ["hcpcs_code", "npi", "group_practice_pac_id"],
    )
