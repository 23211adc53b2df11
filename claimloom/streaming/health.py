"""Duplicate, missing-value and unmatched-key checks on the incoming feed, per UTC submission date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.missing import is_missing
from claimloom.functions.numbers import sum_where
from claimloom.functions.times import utc_date
from claimloom.operators.columns import union_by_name, empty_like
from claimloom.operators.keys import duplicate_keys, key_counts
from claimloom.scratch import materialize
from claimloom.sources.keyed_table import KeyedTable
from claimloom.streaming.runner import collect_distinct_days, enrich_batch, start

DAY = "submitted_date"
# Maps each missing-value metric to the column it checks.
WATCHED = {
    "missing_npi": "npi",
    "missing_code": "hcpcs_code",
    "missing_units": "billed_units",
}
ROW_COUNTS = ("total_rows", *WATCHED, "unlisted_rows")


def health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily metrics table maintained by :func:`monitor_feed`."""
    return KeyedTable(spark, path, [DAY])


def repeated_events_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of duplicate events found by :func:`monitor_feed`, with their counts in ``n_rows``."""
    return KeyedTable(
        spark, f"{path}/repeated_events", [DAY, "event_id"], partition_by=[DAY]
    )


def monitor_feed(
    feed: DataFrame, directory: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Update the exact data quality metrics for every date present in each micro-batch.

    Row counts are added to the stored totals. Duplicates can span batches, so the stream also keeps
    a stateful delivery count per event and emits the few events delivered more than once.
    These are partitioned by date, and each batch reads only the partitions for its own dates.
    """
    known_npis_df = materialize(
        directory.select("npi", F.lit(True).alias("is_listed")).distinct()
    )
    missing_flags = [
        is_missing(F.col(name), feed.schema[name].dataType).alias(metric)
        for metric, name in WATCHED.items()
    ]
    deliveries = feed.select(
        utc_date(F.col("submitted_at")).alias(DAY), "event_id", "npi", *missing_flags
    )
    duplicates_df = duplicate_keys(deliveries, [DAY, "event_id"])

    duplicates_table = repeated_events_table(feed.sparkSession, path).create(
        empty_like(duplicates_df)
    )
    empty_metrics_df = _compute_health_metrics(
        _count_rows(empty_like(deliveries), known_npis_df), empty_like(duplicates_df)
    )
    metrics_table = health_table(feed.sparkSession, path).create(empty_metrics_df)

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_df = materialize(batch_df)
        duplicates_table.upsert(
            batch_df.where(F.col("n_rows").isNotNull()).select(*duplicates_df.columns),
            batch=batch_number,
        )
        days = collect_distinct_days(batch_df, F.col(DAY))
        previous_metrics_df = metrics_table.read(through=batch_number - 1).where(
            F.col(DAY).cast("string").isin(days)
        )
        row_counts_df = union_by_name(
            _count_rows(batch_df.where(F.col("n_rows").isNull()), known_npis_df),
            previous_metrics_df,
        )
        metrics_table.upsert(
            _compute_health_metrics(
                row_counts_df,
                duplicates_table.read(batch_number, partitions=lambda day: day in days),
            ),
            batch=batch_number,
        )

    return start(union_by_name(deliveries, duplicates_df), upsert_batch, path, interval)


def _count_rows(deliveries: DataFrame, known_npis_df: DataFrame) -> DataFrame:
    npi_counts_df = enrich_batch(
        key_counts(deliveries, [DAY, "npi", *WATCHED]), known_npis_df, ["npi"]
    )
    return npi_counts_df.groupBy(DAY).agg(
        sum_where("n_rows").alias("total_rows"),
        *[sum_where("n_rows", where=F.col(metric)).alias(metric) for metric in WATCHED],
        sum_where(
            "n_rows", where=~F.col("missing_npi") & F.col("is_listed").isNull()
        ).alias("unlisted_rows"),
    )


def _compute_health_metrics(
    row_counts_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    sum_exprs = {metric: sum_where(metric).alias(metric) for metric in ROW_COUNTS}
    return (
        union_by_name(row_counts_df, duplicates_df)
        .groupBy(DAY)
        .agg(
            sum_exprs.pop("total_rows"),
            (sum_where("total_rows") - sum_where(F.col("n_rows") - 1)).alias(
                "distinct_events"
            ),
            sum_where("n_rows").alias("nonunique_rows"),
            *sum_exprs.values(),
        )
    )
