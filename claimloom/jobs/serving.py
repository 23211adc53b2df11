"""Write the summary and its derived tables in layouts suited to downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.digests import checksum
from claimloom.plans.dashboard import SCOPE_COLUMNS, build_dashboard_extract
from claimloom.plans.star import denormalize_star_schema, build_star_schema
from claimloom.schemas import SUMMARY_ID_COLUMNS, SUMMARY_KEY
from claimloom.session import session_settings
from claimloom.sources.keyed_table import read_current_rows
from claimloom.sources.parquet import write_parquet, write_partitioned


def refresh_dashboard(
    spark: SparkSession, summary_path: str, extract_path: str
) -> DataFrame:
    """Overwrite the dashboard extract, partitioned by scope and panel. Returns the stored extract."""
    extract_df = build_dashboard_extract(read_summary(spark, summary_path))
    partition_cols = ["scope", "panel"]
    return write_parquet(
        extract_df.sortWithinPartitions(*partition_cols, *SCOPE_COLUMNS),
        extract_path,
        partition_cols,
    )


def write_summary_by_state(summary_df: DataFrame, path: str) -> DataFrame:
    """Write the summary partitioned by state and sorted by ZIP code and practice. Returns the stored rows.

    Spark writes empty and null states to the same partition, so empty states are converted to null before sorting.
    ``summary_df`` is scanned twice, so it should be materialized.
    """
    normalized_df = summary_df.withColumn("state", F.nullif("state", F.lit("")))
    return write_partitioned(
        normalized_df, path, ["state"], ["zip_code", "private_practice_name"]
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored summary for the dashboard. Raises ``ValueError`` unless its ID columns are strings.

    Partition column type inference is disabled so that numeric-looking state values remain strings.
    """
    with session_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        summary_df = read_current_rows(spark, path)
    if any(
        dtype != "string"
        for name, dtype in summary_df.dtypes
        if name in SUMMARY_ID_COLUMNS
    ):
        raise ValueError(
            f"{path} has integer identifiers and so no letter codes; write it with text identifiers"
        )
    return summary_df


def write_star_schema(summary_df: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write three dimension tables and ``fact`` under ``path``; raise if joining them does not reproduce the summary.

    ``summary_df`` is scanned five times, so it should be materialized. Returns the stored tables by name.
    """
    tables = {
        name: write_parquet(df, f"{path}/{name}")
        for name, df in build_star_schema(summary_df).items()
    }
    checksum_expr = checksum([*SUMMARY_KEY, "number_procedures"])
    if (
        denormalize_star_schema(tables).agg(checksum_expr).first()
        != summary_df.agg(checksum_expr).first()
    ):
        raise RuntimeError(f"the tables under {path} do not join back to the summary")
    return tables
