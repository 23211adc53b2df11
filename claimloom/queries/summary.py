"""Queries for service events and for building, writing and publishing the procedure summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.jobs import updates
from claimloom.jobs.serving import write_star_schema, write_summary_by_state
from claimloom.jobs.summarize import (
    DATABASE_SCHEMA,
    DATABASE_TABLE,
    publish_summary,
    sync_summary,
)
from claimloom.operators.expand import expand_rows
from claimloom.plans import star, summary
from claimloom.plans.changes import restate
from claimloom.plans.feed import events_with_score
from claimloom.queries.inputs import InputTables
from claimloom.schemas import BILLING_LINE_KEY
from claimloom.scratch import new_scratch_path
from claimloom.sources.jdbc import DatabaseTable, embedded_database_url, read_jdbc
from claimloom.sources.parquet import write_parquet
from claimloom.sources.views import run_sql

DATABASE_URL_SETTING = "spark.claimloom.database.url"

# Pre-aggregate both sides so that a clinician with a large number of rows does not skew the join.
CODE_USE_BY_SETTING = """
WITH billed AS (
    SELECT hcpcs_code, place_of_service, npi, count(*) AS n_lines, sum(lenient_number(number_of_services)) AS services
    FROM util
    GROUP BY 1, 2, 3)
SELECT hcpcs_code, place_of_service,
       sum(n_lines) AS n_lines, count(*) AS n_clinicians, CAST(sum(services) AS double) AS number_of_services
FROM billed JOIN (SELECT DISTINCT npi FROM prov) USING (npi)
GROUP BY 1, 2
"""


def attach_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each provider location to its clinician's billed codes, filling in defaults if there are none."""
    inputs = InputTables(spark, data_dir)
    return summary.attach_services(inputs.providers, inputs.utilization)


def expand_services_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode service counts into one row per service, numbered from 0 within each clinician and HCPCS code."""
    service_counts = InputTables(spark, data_dir).utilization.select(
        "npi", "hcpcs_code", "number_of_services"
    )
    return expand_rows(service_counts, "number_of_services", serial="serial_no")


def enrich_events_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each row of the event feed with its clinician's quality score."""
    inputs = InputTables(spark, data_dir)
    return events_with_score(
        inputs.feed.select("event_id", "npi", "state", "hcpcs_code"), inputs.quality
    )


def summary_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the procedure summary directly from service counts, keeping identifiers as strings."""
    return InputTables(spark, data_dir).summary


def summary_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the procedure summary enriched with each clinician's quality score."""
    inputs = InputTables(spark, data_dir)
    return summary.build_scored_summary(
        inputs.providers, inputs.utilization, inputs.quality
    )


def publish_summary_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary, load it into the dashboard's database table and return that table.

    Uses the database at ``spark.claimloom.database.url`` if set, otherwise a new embedded database.
    """
    summary_path = new_scratch_path(spark, "summary")
    db_table = _get_database_table(spark)
    write_parquet(InputTables(spark, data_dir).integer_summary, summary_path)
    publish_summary(spark, summary_path, db_table)
    return read_jdbc(spark, db_table, split_by="npi")


def sync_summary_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary, apply billing restatements, sync the changes to the database table and return that table.

    The database is resolved as in :func:`publish_summary_database`.
    """
    inputs = InputTables(spark, data_dir)
    db_table = _get_database_table(spark)
    summary_table = updates.start_summary(
        new_scratch_path(spark, "summary"), inputs.directory, inputs.billing_lines
    )
    publish_summary(spark, summary_table.path, db_table)
    change_log = inputs.table("utilization_updates")
    updates.refresh_summary(
        summary_table,
        inputs.directory,
        restate(inputs.billing_lines, change_log, BILLING_LINE_KEY),
        change_log,
    )
    sync_summary(summary_table, db_table)
    return read_jdbc(spark, db_table, split_by="graduation_year")


def summary_partitioned_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary partitioned by state for state, ZIP code and practice lookups; return totals per ZIP code."""
    unsorted_df = write_parquet(
        InputTables(spark, data_dir).summary, new_scratch_path(spark, "summary")
    )
    partitioned_df = write_summary_by_state(
        unsorted_df, new_scratch_path(spark, "summary-by-state")
    )
    return partitioned_df.groupBy("state", "zip_code").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("group_practice_pac_id").alias("n_practices"),
        F.sum("number_procedures").alias("number_procedures"),
    )


def summary_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary as three dimension tables and a fact table, and return their sizes."""
    summary_df = write_parquet(
        InputTables(spark, data_dir).summary, new_scratch_path(spark, "summary")
    )
    return star.compute_table_stats(
        write_star_schema(summary_df, new_scratch_path(spark, "star"))
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = CODE_USE_BY_SETTING
) -> DataFrame:
    """Run SQL over the raw ``prov`` (directory) and ``util`` (billing) views; defaults to code usage by care setting."""
    inputs = InputTables(spark, data_dir)
    return run_sql(spark, statement, prov=inputs.directory, util=inputs.billing_lines)


def _get_database_table(spark: SparkSession) -> DatabaseTable:
    url = spark.conf.get(DATABASE_URL_SETTING, None) or embedded_database_url(spark)
    return DatabaseTable(url, DATABASE_SCHEMA, DATABASE_TABLE)
