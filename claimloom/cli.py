"""Command-line interface with one subcommand per job."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.commands import CommandLine
from claimloom.jobs import incremental, intake, serving, updates
from claimloom.jobs.refresh import run_refresh
from claimloom.jobs.seed import run_seed
from claimloom.jobs.summarize import (
    DATABASE_SCHEMA,
    DATABASE_TABLE,
    publish_summary,
    run_summary,
    run_weighted_summary,
    sync_summary,
)
from claimloom.operators import keys
from claimloom.operators import profile as profiling
from claimloom.plans.changes import directory_history
from claimloom.plans.cleaning import (
    clean_providers,
    clean_quality,
    standardize_column_names,
)
from claimloom.plans.dashboard import (
    search_practice_pages,
    build_panels,
    filter_by_scope,
)
from claimloom.queries.catalog import discover_queries
from claimloom.schemas import (
    HEADER_ALIASES,
    QUALITY_UPDATES_SCHEMA,
    SERVICE_FEED_SCHEMA,
)
from claimloom.sources.csv import read_csv
from claimloom.sources.jdbc import DatabaseTable
from claimloom.sources.keyed_table import KeyedTable, read_current_rows
from claimloom.sources.lines import read_lines
from claimloom.sources.parquet import read_parquet
from claimloom.sources.views import run_sql
from claimloom.streaming import counts, health, ingest, scores, visits
from claimloom.streaming.runner import read_parquet_stream

SUMMARY_TABLE = f"{DATABASE_SCHEMA}.{DATABASE_TABLE}"

CLI = CommandLine("claimloom", "Clean, check and summarize clinicians' services.")
command, main = CLI.command, CLI.run


@command
def seed(spark, providers_csv, utilization_csv, events) -> None:
    """Stage 1: clean and join the yearly files, and write one event per service."""
    run_seed(spark, providers_csv, utilization_csv, events)


@command
def summarize(
    spark,
    events,
    quality_csv,
    summary,
    *,
    with_quality=False,
    text_ids=False,
    database_url=None,
    database_table=SUMMARY_TABLE,
) -> None:
    """Stage 2: aggregate events into the summary and optionally load it into a database."""
    database = _get_database_table(database_url, database_table)
    run_summary(spark, events, quality_csv, summary, database, with_quality, text_ids)


@command
def publish(spark, summary, database_url, *, database_table=SUMMARY_TABLE) -> None:
    """Overwrite the rows of a database table with the stored summary."""
    publish_summary(spark, summary, _get_database_table(database_url, database_table))


@command
def sync(
    spark, summary, database_url, *, since_batch=0, database_table=SUMMARY_TABLE
) -> None:
    """Sync summary changes to the published table and print the --since-batch value for the next run."""
    database = _get_database_table(database_url, database_table)
    print(sync_summary(updates.summary_table(spark, summary), database, since_batch))


@command
def refresh(
    spark,
    providers_csv,
    utilization_csv,
    quality_csv,
    folder,
    *,
    text_ids=False,
    database_url=None,
    database_table=SUMMARY_TABLE,
) -> DataFrame:
    """Run both stages, skipping up-to-date outputs, and report row counts for each step."""
    database = _get_database_table(database_url, database_table)
    return run_refresh(
        spark, providers_csv, utilization_csv, quality_csv, folder, database, text_ids
    )


@command
def weighted_summary(spark, providers_csv, utilization_csv, summary) -> None:
    """Write the summary directly from the yearly files, without generating events."""
    run_weighted_summary(spark, providers_csv, utilization_csv, summary)


@command
def dashboard(spark, summary, extract) -> None:
    """Rebuild the extract of all dashboard pages from a stored summary."""
    serving.refresh_dashboard(spark, summary, extract)


@command
def by_state(spark, summary, folder) -> None:
    """Write a summary partitioned by state, for fast lookups by state, ZIP code and practice."""
    serving.write_summary_by_state(read_current_rows(spark, summary), folder)


@command
def star(spark, summary, folder) -> None:
    """Write a summary as a star schema with three dimension tables and a fact table."""
    serving.write_star_schema(read_current_rows(spark, summary), folder)


@command
def page(
    spark, summary, *, state=None, zip_code=None, practice=None, practice_name=None
) -> DataFrame:
    """Report the dashboard page for a state, ZIP code or practice, or for each practice matching a name substring."""
    scoped_df = filter_by_scope(
        serving.read_summary(spark, summary), state, zip_code, practice
    )
    sort_cols = [F.desc("panel"), F.desc("n"), "label"]
    if practice_name is None:
        return build_panels(scoped_df).orderBy(*sort_cols)
    return search_practice_pages(scoped_df, practice_name).orderBy(
        "group_practice_pac_id", *sort_cols
    )


@command
def load_extracts(
    spark, dataset: Literal["providers", "utilization", "quality"], csv_folder, table
) -> DataFrame:
    """Load a directory of CSV files with varying headers and report the rejected files."""
    intake.load_extracts(read_lines(spark, csv_folder), dataset, table)
    return intake.get_intake_table(spark, table, "rejected_files").read()


@command
def start_sources(spark, providers, utilization, quality, sources) -> None:
    """Initialize the source tables for incremental loads from the three yearly tables."""
    for dataset, path in {
        "providers": providers,
        "utilization": utilization,
        "quality": quality,
    }.items():
        incremental.start_source(sources, dataset, _read_source(spark, path))


@command
def deliver(spark, csv_folder, sources, summary, extract) -> DataFrame:
    """Merge delivered CSV files into the stored sources, summary and dashboard; report the rejected files."""
    incremental.apply_delivery(read_lines(spark, csv_folder), sources, summary, extract)
    return intake.get_intake_table(spark, sources, "rejected_files").read()


@command
def screen_billing(spark, utilization, folder) -> None:
    """Validate billing lines and split them into accepted and quarantined partitions."""
    intake.validate_billing_lines(_read_source(spark, utilization), folder)


@command
def update_directory(spark, providers, log, table) -> DataFrame:
    """Merge a change log into the provider directory table, initialized from the cleaned PROVIDERS."""
    initial_df = clean_providers(_read_source(spark, providers))
    return updates.apply_log(
        updates.directory_table(spark, table), initial_df, read_parquet(spark, log)
    )


@command
def update_billing(spark, utilization, log, table) -> DataFrame:
    """Merge a change log into the billing table, initialized from UTILIZATION."""
    return updates.apply_log(
        updates.billing_table(spark, table),
        _read_source(spark, utilization),
        read_parquet(spark, log),
    )


@command
def update_summary(spark, providers, utilization, log, table) -> DataFrame:
    """Refresh the stored summary after LOG has been merged into its source, or build it if missing; report changes."""
    source_dfs = _read_source(spark, providers), _read_source(spark, utilization)
    return updates.refresh_summary(
        updates.start_summary(table, *source_dfs), *source_dfs, read_parquet(spark, log)
    )


@command
def update_dashboard(spark, directory_table, billing_table, summary, extract) -> None:
    """Sync the stored summary and dashboard extract with the updated sources, or build them if missing."""
    source_tables = updates.directory_table(
        spark, directory_table
    ), updates.billing_table(spark, billing_table)
    incremental.follow_summary(
        extract, incremental.follow_sources(summary, *source_tables)
    )


@command
def history(spark, providers, log) -> DataFrame:
    """Report every version of each provider directory location with its validity period (SCD Type 2)."""
    return directory_history(
        clean_providers(_read_source(spark, providers)), read_parquet(spark, log)
    )


@command
def stream_events(spark, inbox, folder, *, interval=None) -> None:
    """Ingest streaming events exactly once into date partitions."""
    ingest.ingest_events(
        _read_service_feed(spark, inbox), folder, interval
    ).awaitTermination()


@command
def stream_summary(
    spark, inbox, providers, quality, table, *, interval=None
) -> DataFrame:
    """Maintain a procedure summary from the event stream."""
    static_dfs = _read_source(spark, providers), clean_quality(
        _read_source(spark, quality)
    )
    counts.count_procedures(
        _read_service_feed(spark, inbox), *static_dfs, table, interval
    ).awaitTermination()
    return counts.live_summary_table(spark, table).read()


@command
def stream_daily(spark, inbox, table, *, interval=None) -> DataFrame:
    """Maintain daily procedure and drug counts per state from the event stream."""
    counts.count_daily_volume(
        _read_service_feed(spark, inbox), table, interval
    ).awaitTermination()
    return counts.daily_volume_table(spark, table).read()


@command
def stream_health(spark, inbox, providers, table, *, interval=None) -> DataFrame:
    """Monitor the event stream for duplicates, missing values and unknown clinicians."""
    health.monitor_feed(
        _read_service_feed(spark, inbox),
        _read_source(spark, providers),
        table,
        interval,
    ).awaitTermination()
    return health.health_table(spark, table).read()


@command
def stream_visits(spark, inbox, table, *, interval=None) -> DataFrame:
    """Sessionize streaming events into visits."""
    visits.track_visits(
        _read_service_feed(spark, inbox), table, interval
    ).awaitTermination()
    return visits.visit_table(spark, table).read()


@command
def stream_scores(spark, inbox, quality, table, *, interval=None) -> DataFrame:
    """Maintain the current score for each clinician from a stream of score updates."""
    updates_df = read_parquet_stream(spark, inbox, QUALITY_UPDATES_SCHEMA)
    scores.track_scores(
        updates_df, clean_quality(_read_source(spark, quality)), table, interval
    ).awaitTermination()
    return scores.score_table(spark, table).read()


@command
def check_key(spark, source, *, key=()) -> DataFrame:
    """Check that the --key columns are unique in a table; without --key, check for duplicate rows."""
    return keys.check_key(_read_source(spark, source), key)


@command
def top_duplicates(spark, source, *, key=()) -> DataFrame:
    """Report the 20 most duplicated --key values; without --key, report the most duplicated rows."""
    df = _read_source(spark, source)
    return keys.top_duplicates(df, key or df.columns)


@command
def missing(spark, source) -> DataFrame:
    """Rank a table's columns by missing value count."""
    return profiling.rank_columns_by_missing(_read_source(spark, source))


@command
def profile(spark, source, *, columns=(), stats=profiling.STATISTICS) -> DataFrame:
    """Report count, range, distinct count and missing count of a table's columns."""
    return profiling.profile(_read_source(spark, source), columns, stats)


@command
def sql(spark, statement, *, views=()) -> DataFrame:
    """Run a SQL statement over tables given as --views NAME=PATH."""
    view_paths = dict(view.partition("=")[::2] for view in views)
    return run_sql(
        spark,
        statement,
        **{name: _read_source(spark, path) for name, path in view_paths.items()},
    )


@command
def query(spark, name: Literal[tuple(discover_queries())], data_dir) -> DataFrame:
    """Run a predefined query over a directory of source tables."""
    return discover_queries()[name](spark, data_dir)


def _read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read a source with standardized column names: CSV for ``.csv`` and ``.csv.gz``, else keyed or plain Parquet."""
    if path.rstrip("/").endswith((".csv", ".csv.gz")):
        return read_csv(spark, path, aliases=HEADER_ALIASES)
    keyed_table = KeyedTable.at(spark, path)
    return standardize_column_names(
        keyed_table.read() if keyed_table else read_parquet(spark, path)
    )


def _read_service_feed(spark: SparkSession, input_path: str) -> DataFrame:
    return read_parquet_stream(spark, input_path, SERVICE_FEED_SCHEMA)


def _get_database_table(url: str | None, table: str) -> DatabaseTable | None:
    schema, _, name = table.rpartition(".")
    return DatabaseTable(url, schema or DATABASE_SCHEMA, name) if url else None
