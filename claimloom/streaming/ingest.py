"""Ingest the event feed into date-partitioned Parquet with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.times import utc_date
from claimloom.plans.feed import is_late
from claimloom.schemas import SERVICE_FEED_SCHEMA
from claimloom.streaming.runner import deduplicate_events, start

LANDED_SCHEMA = f"{SERVICE_FEED_SCHEMA}, is_late boolean, destination string, service_date date, batch bigint"


def ingest_events(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each event to ``destination=events`` or ``destination=quarantine``, partitioned by service date.

    Events with a null service time, NPI or HCPCS code are quarantined. Late events are flagged and kept.
    """
    is_valid = (
        F.col("service_at").isNotNull()
        & F.col("npi").isNotNull()
        & F.col("hcpcs_code").isNotNull()
    )
    routed_df = deduplicate_events(feed).withColumns(
        {
            "is_late": is_late(),
            "destination": F.when(is_valid, "events").otherwise("quarantine"),
            "service_date": utc_date(F.col("service_at")),
        }
    )

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Rebalance so that a low-volume date gets one file and a high-volume date is spread across many tasks.
        rebalanced_df = batch_df.withColumn("batch", F.lit(batch_number)).hint(
            "rebalance", "destination", "service_date"
        )
        writer = rebalanced_df.write.partitionBy("destination", "service_date", "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", compression="snappy"
        )

    return start(routed_df, write_batch, path, interval)


def read_ingested_events(spark: SparkSession, path: str) -> DataFrame:
    """Read both outputs of :func:`ingest_events`. Filters on ``destination`` or ``service_date`` prune partitions."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)
