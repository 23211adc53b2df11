"""Model queries for imputing missing provider data and clustering practices into peer groups."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.models import peer_groups, scores, specialty
from claimloom.queries.inputs import InputTables


def predict_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing clinician's listed specialty and the one predicted from their HCPCS codes."""
    inputs = InputTables(spark, data_dir)
    return specialty.predict_specialty(inputs.directory, inputs.utilization)


def impute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed clinician's actual quality score and the one predicted from their directory records."""
    inputs = InputTables(spark, data_dir)
    return scores.impute_quality_scores(inputs.directory, inputs.quality)


def cluster_practice_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster practices into eight peer groups by procedure and drug mix."""
    inputs = InputTables(spark, data_dir)
    return peer_groups.cluster_practice_mix(inputs.directory, inputs.utilization)
