"""Transformations for the feed of service events reported by practices. Redelivered events are exact duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import is_finite
from claimloom.functions.times import gap_exceeds
from claimloom.operators.columns import union_by_name
from claimloom.operators.grain import dedupe
from claimloom.operators.salting import salted_lookup_join
from claimloom.operators.timeline import as_of_join
from claimloom.plans.changes import valid_score_updates

LATE_ARRIVAL_THRESHOLD = timedelta(days=7)


def is_late() -> Column:
    """Return whether an event was submitted over ``LATE_ARRIVAL_THRESHOLD`` after its service; false if undated."""
    return gap_exceeds(
        F.col("service_at"), F.col("submitted_at"), LATE_ARRIVAL_THRESHOLD
    ).eqNullSafe(True)


def distinct_events(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events, keeping ``event_id`` and the given columns."""
    return feed.select("event_id", *columns).distinct()


def feed_to_utilization(feed: DataFrame) -> DataFrame:
    """Aggregate events to one billing line per clinician, code and place of service, with exact patient counts."""
    keys = ["npi", "hcpcs_code", "place_of_service"]
    events = distinct_events(
        feed, *keys, "hcpcs_drug_indicator", "beneficiary_id", "billed_units"
    )
    units = F.col("billed_units")
    return events.groupBy(*keys).agg(
        F.max("hcpcs_drug_indicator").alias("hcpcs_drug_indicator"),
        F.count("*").alias("n_events"),
        F.sum(F.when(is_finite(units), units)).alias("number_of_services"),
        F.count_distinct("beneficiary_id").alias("number_of_medicare_beneficiaries"),
    )


def events_with_score(feed: DataFrame, quality: DataFrame) -> DataFrame:
    """Left join each feed row to its clinician's yearly score. Salted because one clinician may dominate the feed."""
    return salted_lookup_join(feed, quality, ["npi"], spread_by=["event_id"])


def events_with_score_as_of(
    feed: DataFrame, quality: DataFrame, quality_updates: DataFrame
) -> DataFrame:
    """Join each event to its clinician's score as of the time of service.

    ``update_id`` identifies the update that set the score. It is null if the yearly score in ``quality``
    was still in effect. Undated events also get the yearly score.
    """
    updates = dedupe(
        valid_score_updates(quality_updates),
        ["npi", "changed_at"],
        prefer=["update_id"],
    )
    events = distinct_events(feed, "npi", "service_at")
    return as_of_join(
        events, union_by_name(quality, updates), ["npi"], "service_at", "changed_at"
    )
