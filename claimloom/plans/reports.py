"""Reports by state, hospital, practice, medical school and clinician.

``directory`` arguments accept the raw or cleaned directory; ``providers`` must be the cleaned directory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.codes import zip5
from claimloom.functions.numbers import to_integer, sum_where
from claimloom.operators.grain import merge_duplicates
from claimloom.operators.joins import lookup_join, materialize_for_join, skew_join
from claimloom.operators.keys import key_counts
from claimloom.operators.quantiles import medians, order_statistics
from claimloom.operators.ranking import most_frequent
from claimloom.plans.cleaning import (
    get_billed_services,
    compute_clinician_metrics,
    get_clinician_specialties,
    compute_clinician_volumes,
    unpivot_hospital_affiliations,
    get_practice_members,
)
from claimloom.schemas import (
    ADDRESS_COLUMNS,
    EDUCATION_COLUMNS,
    SECONDARY_SPECIALTY_COLUMNS,
)
from claimloom.scratch import materialize


def allocated_volume_by_state(
    providers: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Compute volume per state, both as the dashboard reports it and allocated across each clinician's locations.

    Only ``allocated_volume`` sums to the billed volume.
    """
    location_counts = key_counts(
        providers.where(F.col("npi").isNotNull()), ["npi", "state"], "n_here"
    )
    # Each clinician now has at most one row per state, so there are no hot keys.
    with_totals = location_counts.withColumn(
        "n_anywhere", F.sum("n_here").over(Window.partitionBy("npi"))
    )
    reported_volume = F.col("n_here") * F.col("volume")
    return (
        with_totals.join(compute_clinician_volumes(utilization), "npi")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_clinicians"),
            F.sum(reported_volume).alias("reported_volume"),
            F.sum(reported_volume / F.col("n_anywhere")).alias("allocated_volume"),
        )
    )


def hospital_summary(
    directory: DataFrame, utilization: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return each hospital's most frequent name and its clinicians' count, total volume and mean score."""
    affiliations = unpivot_hospital_affiliations(directory)
    staff = lookup_join(
        affiliations.select("ccn", "npi").distinct(),
        compute_clinician_metrics(utilization, quality),
        ["npi"],
    )
    totals = staff.groupBy("ccn").agg(
        F.count("*").alias("n_clinicians"),
        sum_where("volume").alias("clinician_volume"),
        F.avg("final_mips_score").alias("mean_score"),
    )
    hospitals = totals.join(
        most_frequent(affiliations, ["ccn"], "hospital_name"), "ccn", "left"
    )
    return hospitals.select(
        "ccn", "hospital_name", "n_clinicians", "clinician_volume", "mean_score"
    )


def specialty_coverage(providers: DataFrame) -> DataFrame:
    """Count clinicians per ZIP code and specialty, split into primary and secondary-only."""
    specialties = providers.select(
        "state",
        zip5().alias("zip_code"),
        "npi",
        F.posexplode(F.array("primary_specialty", *SECONDARY_SPECIALTY_COLUMNS)).alias(
            "slot", "specialty"
        ),
    ).dropna(subset=["npi", "specialty"])
    keys = ["state", "zip_code", "specialty"]
    clinicians = specialties.groupBy(*keys, "npi").agg(
        (F.min("slot") == 0).alias("is_primary")
    )
    return clinicians.groupBy(*keys).agg(
        F.count_if("is_primary").alias("n_primary"),
        F.count_if(~F.col("is_primary")).alias("n_secondary_only"),
    )


def practice_scorecard(
    directory: DataFrame, utilization: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return each group practice's site and member counts, total volume, and mean and volume-weighted scores."""
    practice_key = "group_practice_pac_id"
    practice_rows = directory.where(F.col(practice_key).isNotNull()).withColumn(
        "zip_code", zip5()
    )
    sites = merge_duplicates(
        practice_rows, [practice_key, *ADDRESS_COLUMNS], ["organization_legal_name"]
    )
    practices = sites.groupBy(practice_key).agg(
        F.max("organization_legal_name").alias("private_practice_name"),
        F.count("*").alias("n_sites"),
    )

    members = lookup_join(
        get_practice_members(directory),
        compute_clinician_metrics(utilization, quality),
        ["npi"],
    )
    score = F.col("final_mips_score")
    volume = F.col("volume")
    metrics = members.groupBy(practice_key).agg(
        F.count("*").alias("n_clinicians"),
        F.sum(volume).alias("total_volume"),
        F.count(score).alias("n_scored"),
        F.avg(score).alias("mean_score"),
        F.try_divide(
            F.sum(score * volume), sum_where(volume, where=score.isNotNull())
        ).alias("weighted_score"),
    )
    return practices.join(metrics, practice_key, "left").fillna(
        0, ["n_clinicians", "total_volume", "n_scored"]
    )


def quality_by_school(directory: DataFrame, quality: DataFrame) -> DataFrame:
    """Compute the mean and exact median score per medical school and graduation decade."""
    year = F.col("graduation_year")
    clinician_rows = directory.where(F.col("npi").isNotNull()).withColumn(
        "graduation_year", to_integer(year, "int")
    )
    graduates = merge_duplicates(clinician_rows, ["npi"], EDUCATION_COLUMNS).withColumn(
        "decade", F.try_subtract(year, F.pmod(year, 10))
    )
    keys = ["medical_school_name", "decade"]
    scored = materialize(
        graduates.join(quality, "npi", "left").select(*keys, "final_mips_score")
    )
    cohorts = scored.groupBy(*keys).agg(
        F.count("*").alias("n_clinicians"),
        F.count("final_mips_score").alias("n_scored"),
        F.avg("final_mips_score").alias("mean_score"),
    )
    return lookup_join(
        cohorts,
        medians(scored, keys, "final_mips_score", "median_score"),
        keys,
        nulls_match=True,
    )


def billing_outliers(
    directory: DataFrame,
    utilization: DataFrame,
    min_peers: int = 10,
    iqr_factor: int = 3,
) -> DataFrame:
    """Find clinicians whose volume for a code exceeds ``Q3 + iqr_factor * IQR`` within their specialty."""
    services = (
        get_billed_services(utilization).select("npi", "hcpcs_code", "volume").dropna()
    )
    billed = materialize(
        skew_join(services, get_clinician_specialties(directory), ["npi"])
    )
    peer_keys = ["primary_specialty", "hcpcs_code"]
    positions = {"q1": lambda n: F.ceil(n / 4), "q3": lambda n: F.ceil(3 * n / 4)}
    quartiles = order_statistics(
        billed, peer_keys, "volume", positions
    ).withColumnRenamed("n_values", "n_peers")
    q1, q3 = F.col("q1"), F.col("q3")
    return (
        skew_join(
            billed,
            materialize_for_join(quartiles.where(F.col("n_peers") >= min_peers)),
            peer_keys,
        )
        .where(F.col("volume") > q3 + iqr_factor * (q3 - q1))
        .select(
            "npi", "hcpcs_code", "primary_specialty", "volume", "n_peers", "q1", "q3"
        )
    )
