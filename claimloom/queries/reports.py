"""Analytical reports that supplement the dashboard panels."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans import reports
from claimloom.queries.inputs import InputTables


def allocated_volume_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state volumes without double counting, alongside the dashboard totals that repeat volume per location."""
    inputs = InputTables(spark, data_dir)
    return reports.allocated_volume_by_state(inputs.providers, inputs.utilization)


def hospital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinician count, clinician volume and mean quality score for each hospital."""
    inputs = InputTables(spark, data_dir)
    return reports.hospital_summary(
        inputs.directory, inputs.utilization, inputs.quality
    )


def specialty_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clinicians per ZIP code who list each specialty as primary or secondary."""
    return reports.specialty_coverage(InputTables(spark, data_dir).providers)


def practice_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinician count, site count, volume and quality scores for each group practice."""
    inputs = InputTables(spark, data_dir)
    return reports.practice_scorecard(
        inputs.directory, inputs.utilization, inputs.quality
    )


def quality_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality scores by medical school and graduation decade."""
    inputs = InputTables(spark, data_dir)
    return reports.quality_by_school(inputs.directory, inputs.quality)


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinicians who bill a HCPCS code far more often than their peers in the same specialty."""
    inputs = InputTables(spark, data_dir)
    return reports.billing_outliers(inputs.directory, inputs.utilization)
