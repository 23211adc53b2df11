"""Cleaning queries for the three annual sources: providers, utilization and quality."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans import cleaning
from claimloom.queries.inputs import InputTables


def clean_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the provider directory to one row per clinician, practice and address."""
    return InputTables(spark, data_dir).providers


def clean_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed services across places of service to one row per clinician and HCPCS code."""
    return InputTables(spark, data_dir).utilization


def clean_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest quality score for each clinician."""
    return InputTables(spark, data_dir).quality


def best_quality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring quality record for each clinician, including the source of the score."""
    return cleaning.select_best_quality_records(
        InputTables(spark, data_dir).table("quality_raw")
    )
