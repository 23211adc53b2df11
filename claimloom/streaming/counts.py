"""Running counts over the event feed.

Spark keeps the totals in the state store and emits those updated by each micro-batch. Upserting totals
rather than increments makes batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimloom.functions.codes import is_drug, zip5
from claimloom.functions.times import utc_date
from claimloom.operators.columns import union_by_name, empty_like
from claimloom.plans.cleaning import get_clinician_specialties
from claimloom.plans.feed import is_late
from claimloom.plans.summary import MISSING_LABEL
from claimloom.scratch import materialize
from claimloom.sources.keyed_table import KeyedTable
from claimloom.streaming.runner import deduplicate_events, enrich_batch, start

LIVE_SUMMARY_KEY = ("npi", "group_practice_pac_id", "state", "zip_code", "hcpcs_code")


def live_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`count_procedures`."""
    return KeyedTable(spark, path, LIVE_SUMMARY_KEY)


def count_procedures(
    feed: DataFrame,
    directory_df: DataFrame,
    quality: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count events per clinician, practice, state, ZIP and HCPCS code, enriched with specialty and quality score.

    Specialties and scores are snapshotted when the stream starts. Clinicians not in the directory are still counted.
    """
    clinicians_df = materialize(
        get_clinician_specialties(directory_df).join(quality, "npi", "full")
    )
    events_df = deduplicate_events(feed.select("event_id", *LIVE_SUMMARY_KEY))
    normalized_df = events_df.withColumn("zip_code", zip5()).fillna(
        {"hcpcs_code": MISSING_LABEL}
    )
    totals_df = normalized_df.groupBy(*LIVE_SUMMARY_KEY).agg(
        F.count("*").alias("number_procedures")
    )

    output_columns = [
        *LIVE_SUMMARY_KEY,
        "primary_specialty",
        "final_mips_score",
        "number_procedures",
    ]
    empty_df = empty_like(union_by_name(empty_like(totals_df), clinicians_df)).select(
        output_columns
    )
    table = live_summary_table(feed.sparkSession, path).create(empty_df)

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.upsert(
            enrich_batch(materialize(batch_df), clinicians_df, ["npi"]).select(
                output_columns
            ),
            batch=batch_number,
        )

    return start(totals_df, upsert_batch, path, interval)


def daily_volume_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`count_daily_volume`."""
    return KeyedTable(spark, path, ["state", "service_date"])


def count_daily_volume(
    feed: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Count procedures, drugs and late events per state and UTC service date. Late events update past totals."""
    valid_df = feed.where(F.col("service_at").isNotNull())
    events_df = deduplicate_events(
        valid_df.select(
            "event_id", "state", "service_at", "submitted_at", "hcpcs_drug_indicator"
        )
    )
    daily_counts_df = events_df.groupBy(
        "state", utc_date(F.col("service_at")).alias("service_date")
    ).agg(
        F.count_if(~is_drug()).alias("n_procedures"),
        F.count_if(is_drug()).alias("n_drugs"),
        F.count_if(is_late()).alias("n_late"),
    )
    table = daily_volume_table(feed.sparkSession, path).create(
        empty_like(daily_counts_df)
    )
    return start(
        daily_counts_df,
        lambda batch_df, batch_number: table.upsert(batch_df, batch=batch_number),
        path,
        interval,
    )
