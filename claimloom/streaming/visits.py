"""Sessionize the event feed into visits by patient and clinician."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.codes import is_drug
from claimloom.functions.times import utc_date
from claimloom.operators.columns import empty_like
from claimloom.operators.joins import materialize_distinct_keys, semi_join
from claimloom.operators.timeline import merge_spans
from claimloom.scratch import materialize
from claimloom.sources.keyed_table import KeyedTable
from claimloom.streaming.runner import collect_distinct_days, deduplicate_events, start

PAIR = ("beneficiary_id", "npi")
FIRST = "first_service_at"
LAST = "last_service_at"
VISIT_GAP = timedelta(minutes=30)


def visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`track_visits`, partitioned by visit start and end date."""
    return KeyedTable(spark, path, [*PAIR, FIRST, LAST], partition_by=[FIRST, LAST])


def track_visits(
    feed: DataFrame, path: str, interval: str | None = None, gap: timedelta = VISIT_GAP
) -> StreamingQuery:
    """Maintain one row per visit, defined as a session whose consecutive events are at most ``gap`` apart.

    Spark's session windows are finalized at the watermark, but here a late event may still extend a visit
    or merge two. Each micro-batch is therefore merged with the stored visits it could affect, and the result
    replaces them. Only partitions covering days within ``gap`` of the batch's events are read and written.
    """
    events = deduplicate_events(
        feed.select(
            "event_id", *PAIR, "service_at", is_drug().alias("is_drug")
        ).dropna()
    )
    event_spans = events.select(
        *PAIR,
        F.col("service_at").alias(FIRST),
        F.col("service_at").alias(LAST),
        F.lit(1).cast("bigint").alias("n_events"),
        F.col("is_drug").cast("bigint").alias("n_drugs"),
    )
    table = visit_table(feed.sparkSession, path).create(empty_like(event_spans))

    def shift_service_date(offset: timedelta) -> Column:
        return utc_date(
            F.timestamp_micros(
                F.unix_micros(FIRST) + offset // timedelta(microseconds=1)
            )
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        days = collect_distinct_days(
            batch_df,
            F.explode(F.sequence(shift_service_date(-gap), shift_service_date(gap))),
        )
        candidate_visits = table.read(
            batch_id - 1,
            partitions=lambda first, last: any(first <= day <= last for day in days),
        )
        affected_visits = materialize(
            semi_join(candidate_visits, materialize_distinct_keys(batch_df, PAIR), PAIR)
        )
        merged_visits = merge_spans(
            batch_df.unionByName(affected_visits),
            PAIR,
            FIRST,
            LAST,
            gap,
            ["n_events", "n_drugs"],
        )
        table.replace(affected_visits, merged_visits, batch=batch_id)

    return start(event_spans, merge_batch, path, interval)
