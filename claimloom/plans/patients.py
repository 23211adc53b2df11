"""Patient counts by area and referral flows. Distinct counts are not additive, so HLL sketches are merged instead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import zip5
from claimloom.functions.numbers import percent
from claimloom.functions.times import utc_date
from claimloom.operators.grain import expand_grouping_sets
from claimloom.operators.joins import lookup_join
from claimloom.operators.salting import fan_out_join
from claimloom.operators.sketches import build_hll_sketches
from claimloom.scratch import materialize

AREA_LEVELS = {"zip": ("state", "zip_code"), "state": ("state",), "nation": ()}


def patient_sketches(feed: DataFrame) -> DataFrame:
    """Build a bounded-size HLL ``sketch`` of patients per state and five-character ZIP code."""
    visits = feed.where(F.col("beneficiary_id").isNotNull()).withColumn(
        "zip_code", zip5()
    )
    return build_hll_sketches(visits, AREA_LEVELS["zip"], "beneficiary_id")


def estimate_patients_by_area(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients at each level of ``AREA_LEVELS``. ``sketches`` may span multiple periods."""
    areas = expand_grouping_sets(sketches, "level", AREA_LEVELS).groupBy(
        "level", "state", "zip_code"
    )
    return areas.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients")
    )


def patient_flows(feed: DataFrame, days: int = 30) -> DataFrame:
    """Build the referral network: for each clinician, the other clinicians their patients see 1 to ``days`` days later.

    A *contact* is a distinct (patient, clinician, UTC day). ``n_contacts`` counts contacts with ``to_npi`` that
    follow one with ``from_npi``, ``n_patients`` counts the distinct patients involved, and ``pct_patients`` is their
    percentage of all patients of ``from_npi``. Same-day contacts do not count as following each other.

    Each follow-up interval is truncated at the patient's next contact with the same clinician. Those intervals never
    overlap, so a later contact matches each earlier clinician at most once. The range join is bucketed by time, so
    only nearby contacts are compared.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    patient_key, day = "beneficiary_id", F.col("day")
    visits = feed.select(
        patient_key, "npi", F.unix_date(utc_date(F.col("service_at"))).alias("day")
    )
    contacts = materialize(visits.dropna().distinct())

    next_contact_day = F.lead(day).over(
        Window.partitionBy(patient_key, "npi").orderBy(day)
    )
    intervals = contacts.select(
        patient_key, "npi", day + 1, F.least(day + days, next_contact_day)
    )
    intervals = intervals.toDF(patient_key, "from_npi", "since", "until")
    time_buckets = F.sequence(
        F.floor(F.col("since") / days), F.floor(F.col("until") / days)
    )
    bucketed_intervals = intervals.withColumn("slot", F.explode(time_buckets))
    follow_ups = contacts.select(
        patient_key,
        F.col("npi").alias("to_npi"),
        day,
        F.floor(day / days).alias("slot"),
    )
    flows = (
        fan_out_join(
            follow_ups,
            bucketed_intervals,
            [patient_key, "slot"],
            spread_by=["to_npi", "day"],
        )
        .where(
            day.between(F.col("since"), F.col("until"))
            & (F.col("from_npi") != F.col("to_npi"))
        )
        .groupBy("from_npi", "to_npi")
        .agg(
            F.count("*").alias("n_contacts"),
            F.count_distinct(patient_key).alias("n_patients"),
        )
    )
    patient_counts = contacts.groupBy(F.col("npi").alias("from_npi")).agg(
        F.count_distinct(patient_key).alias("n_seen")
    )
    pct_patients = percent(F.col("n_patients"), F.col("n_seen"))
    return lookup_join(flows, patient_counts, ["from_npi"]).select(
        *flows.columns, pct_patients.alias("pct_patients")
    )
