"""Shared streaming helpers: the file source, event deduplication and query startup."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.operators.joins import materialize_distinct_keys, lookup_join, semi_join
from claimloom.session import session_settings

# Event IDs are retained indefinitely, so state is kept on disk in RocksDB rather than on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, with at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``, no matter how late a duplicate arrives.

    No watermark is set, because it would drop late events or let late duplicates through. The state holds only the IDs.
    """
    return events_df.dropDuplicates(["event_id"])


def collect_distinct_days(batch_df: DataFrame, date_column: Column) -> set[str]:
    """Collect a batch's distinct dates as strings for partition pruning. Dates are few enough to collect safely."""
    return set(
        batch_df.select(date_column.alias("day"))
        .agg(F.collect_set("day").cast("array<string>"))
        .first()[0]
    )


def enrich_batch(
    batch_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join a materialized batch to a large static lookup table, shuffling only the matching lookup rows."""
    return lookup_join(
        batch_df,
        semi_join(lookup_df, materialize_distinct_keys(batch_df, join_keys), join_keys),
        join_keys,
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_number)`` with each micro-batch's new or updated rows.

    Batches are numbered from 1, and the checkpoint is stored under the output ``path``. After a restart the last
    batch may be replayed with the same number and rows, so ``write_batch`` must be idempotent. With an ``interval``
    such as ``"1 minute"`` the query keeps running; without one it processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streaming queries disable AQE, but the joins and writes within a batch rely on it.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id + 1)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with session_settings(
        spark,
        {
            name: spark.conf.get(name, default)
            for name, default in STATE_STORE_DEFAULTS.items()
        },
    ):
        return writer.start(checkpointLocation=f"{path}/_progress")
