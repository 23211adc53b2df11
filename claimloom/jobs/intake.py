"""Ingest delivered files: load valid records and quarantine the rest for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.plans.audits import flag_billing_errors
from claimloom.plans.extracts import (
    validate_files,
    dataset_from_file_name,
    faulty_lines,
    parse_dataset,
)
from claimloom.sources.keyed_table import KeyedTable
from claimloom.sources.parquet import write_parquet


def get_intake_table(
    spark: SparkSession, path: str, table_name: str = "records"
) -> KeyedTable:
    """Return the ``records``, ``rejected_files`` or ``faulty_lines`` table written by :func:`load_extracts`."""
    return KeyedTable(spark, f"{path}/{table_name}", ["file_name"])


def load_extracts(lines_df: DataFrame, dataset: str, path: str) -> DataFrame:
    """Load the dataset's files into the table under ``path``, recording rejected files and malformed lines.

    Each file replaces all rows previously loaded under the same file name, so a delivery can be replayed or
    corrected. Returns all stored records.
    """
    dataset_lines_df = lines_df.where(dataset_from_file_name() == dataset)
    record_rejections(dataset_lines_df, path)
    records_table = get_intake_table(lines_df.sparkSession, path)
    records_table.replace(
        dataset_lines_df.select("file_name").distinct(),
        parse_dataset(dataset_lines_df, dataset),
    )
    return records_table.read()


def record_rejections(lines_df: DataFrame, path: str) -> None:
    """Record rejected files and malformed lines under ``path``, with the reason for each."""
    error_dfs = {
        "rejected_files": validate_files(lines_df).where(F.col("status") != "ok"),
        "faulty_lines": faulty_lines(lines_df),
    }
    for table_name, df in error_dfs.items():
        get_intake_table(lines_df.sparkSession, path, table_name).replace(
            lines_df.select("file_name").distinct(), df
        )


def quarantine_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine directory with the malformed lines from all files. Returns the stored lines."""
    return write_parquet(faulty_lines(lines_df), path)


def validate_billing_lines(billing_df: DataFrame, path: str) -> DataFrame:
    """Write each billing line, with its ``reasons``, to the ``verdict=accepted`` or ``verdict=quarantine`` partition.

    A single write produces both partitions, so their union always equals the input. Returns the stored lines.
    """
    verdict = F.when(F.col("reasons") == "", "accepted").otherwise("quarantine")
    return write_parquet(
        flag_billing_errors(billing_df).withColumn("verdict", verdict),
        path,
        ["verdict"],
    )
