"""Validation and ingestion of CSV extracts, stored one row per line in the ``extract_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.jobs.intake import load_extracts, quarantine_lines
from claimloom.plans.extracts import validate_files, parse_header_fields
from claimloom.queries.inputs import InputTables
from claimloom.scratch import new_scratch_path


def normalize_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its normalized column name and flag name collisions within a file."""
    return parse_header_fields(InputTables(spark, data_dir).table("extract_lines"))


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extract file has the required columns for its dataset."""
    return validate_files(InputTables(spark, data_dir).table("extract_lines"))


def ingest_utilization_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid utilization files into one table, mapping columns by each file's header, and return it."""
    return _ingest_dataset(spark, data_dir, "utilization")


def ingest_provider_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid provider files into one table, mapping columns by each file's header, and return it."""
    return _ingest_dataset(spark, data_dir, "providers")


def ingest_quality_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid quality files into one table, mapping columns by each file's header, and return it."""
    return _ingest_dataset(spark, data_dir, "quality")


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed lines that a permissive load would silently drop, pad or truncate."""
    return quarantine_lines(
        InputTables(spark, data_dir).table("extract_lines"),
        new_scratch_path(spark, "quarantine"),
    )


def _ingest_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return load_extracts(
        InputTables(spark, data_dir).table("extract_lines"),
        dataset,
        new_scratch_path(spark, dataset),
    )
