"""Build service events and the wide procedure summary from the cleaned sources.

Services are billed per clinician, but the directory has one row per location. A clinician's full volume
is therefore repeated at each of their locations, and totals over the summary overstate what was billed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import zip5
from claimloom.functions.numbers import to_integer
from claimloom.operators.expand import expand_rows
from claimloom.operators.joins import lookup_join, skew_join
from claimloom.operators.keys import key_counts
from claimloom.operators.packing import abbreviate, count_runs, unpack_runs
from claimloom.operators.salting import fan_out_join
from claimloom.plans.cleaning import get_billed_services
from claimloom.schemas import (
    INTEGER_ATTRIBUTE_TYPES,
    INTEGER_ID_TYPES,
    LOCATION_KEY,
    PROCEDURE_COLUMNS,
    SERVICE_COUNT_COLUMNS,
    SUMMARY_KEY,
)
from claimloom.session import get_shuffle_partitions

# Fill values for null service codes, labels and counts.
MISSING_LABEL = "none"
SERVICE_DEFAULTS = {
    **dict.fromkeys(PROCEDURE_COLUMNS, MISSING_LABEL),
    **dict.fromkeys(SERVICE_COUNT_COLUMNS, 0),
}
# Maps directory column names to their names in the summary.
SUMMARY_COLUMN_RENAMES = {"organization_legal_name": "private_practice_name"}
# Locations that become equal after the summary's casts share this hash. Used only as a partition key.
LOCATION_HASH_COLUMN = "_place_hash"


def attach_services(
    providers: DataFrame, utilization: DataFrame, co_partitioned: bool = False
) -> DataFrame:
    """Left join each location to every code its clinician bills, filling nulls with ``SERVICE_DEFAULTS``.

    Set ``co_partitioned`` to join without a shuffle when both sides are co-partitioned by ``npi`` and have no skew.
    """
    if co_partitioned:
        joined = providers.join(utilization.hint("merge"), "npi", "left")
    else:
        joined = fan_out_join(
            providers, utilization, ["npi"], spread_by=LOCATION_KEY, how="left"
        )
    return joined.fillna(SERVICE_DEFAULTS)


def explode_service_events(
    providers: DataFrame,
    utilization: DataFrame,
    sequence_column: str | None = None,
    co_partitioned: bool = False,
) -> DataFrame:
    """Return one row per service and location. Each event repeats its code's full counts, so do not sum them."""
    services = attach_services(providers, utilization, co_partitioned)
    return expand_rows(
        services, "number_of_services", sequence_column, already_spread=True
    )


def join_quality_scores(df: DataFrame, quality: DataFrame) -> DataFrame:
    """Add each clinician's ``final_mips_score``, or null if unmatched, without dropping or duplicating rows."""
    return lookup_join(df, quality.select("npi", "final_mips_score"), ["npi"])


def count_events(
    events: DataFrame, n_tasks: int | None = None, with_place_hash: bool = False
) -> DataFrame:
    """Count events into ``number_procedures``, grouped by the summary key while its columns are still strings.

    Aggregating first reduces the rows that score joins and casts must process. Events may be in any order, but
    consecutive events for a location, as produced by :func:`explode_service_events`, are packed into one row
    for the shuffle, with a numeric ID and a count for each code.

    ``with_place_hash`` includes the hash column used to split the counts into ``n_tasks`` partitions. Given that
    column and the same partition count, :func:`build_procedure_summary` avoids another shuffle.
    """
    encoded, decode = abbreviate(
        events.withColumnsRenamed(SUMMARY_COLUMN_RENAMES).select(*SUMMARY_KEY),
        PROCEDURE_COLUMNS,
    )
    location_columns = [name for name in SUMMARY_KEY if name not in PROCEDURE_COLUMNS]
    cast_exprs = _cast_expressions({**INTEGER_ATTRIBUTE_TYPES, **INTEGER_ID_TYPES})
    packed_runs = (
        count_runs(encoded, location_columns, "number_procedures")
        .withColumn(
            LOCATION_HASH_COLUMN,
            F.xxhash64(*[cast_exprs.get(name, name) for name in location_columns]),
        )
        .repartition(
            n_tasks or get_shuffle_partitions(events.sparkSession), LOCATION_HASH_COLUMN
        )
    )
    runs = unpack_runs(packed_runs, [*location_columns, LOCATION_HASH_COLUMN])
    counts = runs.groupBy(*encoded.columns, LOCATION_HASH_COLUMN).agg(
        F.sum("number_procedures").alias("number_procedures")
    )
    return decode(counts).select(
        *SUMMARY_KEY,
        "number_procedures",
        *([LOCATION_HASH_COLUMN] if with_place_hash else [])
    )


def count_services(providers: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return counts that sum to the same totals as :func:`count_events`, without exploding services into events."""
    billed = get_billed_services(
        attach_services(providers, utilization)
    ).withColumnsRenamed(SUMMARY_COLUMN_RENAMES)
    return billed.select(*SUMMARY_KEY, F.col("volume").alias("number_procedures"))


def build_procedure_summary(
    counts: DataFrame, integer_ids: bool = True, n_tasks: int | None = None
) -> DataFrame:
    """Cast service counts to the summary schema and sum the rows whose keys become equal.

    ``integer_ids`` matches the database schema, in which identifiers lose their leading zeros and codes
    containing a letter become null. Extra columns in ``counts``, such as a score, become part of the grouping key.

    Rows are partitioned by clinician and practice, so their shared columns compress well. If ``counts`` has
    ``LOCATION_HASH_COLUMN``, that is the partition key instead, and no shuffle is needed when the input is
    already split into ``n_tasks`` partitions by it.
    """
    typed = _cast_columns(
        counts, {**INTEGER_ATTRIBUTE_TYPES, **(INTEGER_ID_TYPES if integer_ids else {})}
    )
    group_keys = [name for name in counts.columns if name != "number_procedures"]
    partition_keys = (
        [LOCATION_HASH_COLUMN]
        if LOCATION_HASH_COLUMN in group_keys
        else ["npi", "group_practice_pac_id"]
    )
    partitioned = typed.repartition(
        n_tasks or get_shuffle_partitions(counts.sparkSession), *partition_keys
    )
    return (
        partitioned.groupBy(*group_keys)
        .agg(F.sum("number_procedures").alias("number_procedures"))
        .drop(LOCATION_HASH_COLUMN)
    )


def build_weighted_summary(
    providers: DataFrame, utilization: DataFrame, key: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Build the summary directly from the service counts, keeping identifiers as strings.

    Both sides are aggregated to the summary's grain before the join, so the wide result is never
    shuffled. ``key`` may include additional columns from ``providers``.
    """
    return _join_locations(
        providers, _prepare_billed_services(utilization), key, add_up="volume"
    )


def build_scored_summary(
    providers: DataFrame, utilization: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return the output of :func:`build_weighted_summary` with each clinician's ``final_mips_score``."""
    return build_weighted_summary(
        join_quality_scores(providers, quality),
        utilization,
        [*SUMMARY_KEY, "final_mips_score"],
    )


def build_summary_slice(
    providers: DataFrame, utilization: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build a cheaper alternative to :func:`build_weighted_summary` for reports that read only ``npi`` and ``columns``.

    The result has the same distinct combinations of these columns and the same ``number_procedures`` totals,
    but its row count may differ.
    """
    services = _prepare_billed_services(utilization)
    if "hcpcs_code" not in columns:
        label_columns = [name for name in columns if name in PROCEDURE_COLUMNS]
        services = services.groupBy("npi", *label_columns).agg(
            F.sum("volume").alias("volume")
        )
    return _join_locations(providers, services, list(dict.fromkeys(["npi", *columns])))


def _prepare_billed_services(utilization: DataFrame) -> DataFrame:
    return (
        get_billed_services(utilization)
        .fillna(SERVICE_DEFAULTS)
        .select("npi", *PROCEDURE_COLUMNS, "volume")
    )


def _join_locations(
    providers: DataFrame,
    services: DataFrame,
    columns: Sequence[str],
    add_up: str | None = None,
) -> DataFrame:
    """Join services to their clinician's locations, aggregating locations that match on ``columns`` into one row."""
    directory = _cast_columns(
        providers.withColumnsRenamed(SUMMARY_COLUMN_RENAMES), INTEGER_ATTRIBUTE_TYPES
    )
    location_columns = [name for name in columns if name not in PROCEDURE_COLUMNS]
    if "hcpcs_code" in columns:
        locations = directory.select(*location_columns)
        npis = providers.select("npi")
        joined = fan_out_join(
            locations,
            services,
            ["npi"],
            spread_by=location_columns,
            add_up=add_up,
            sample=npis,
            count_left="n_locations",
        )
    else:
        joined = skew_join(
            key_counts(directory, location_columns, "n_locations"), services, ["npi"]
        )
    return joined.select(
        *columns, (F.col("n_locations") * F.col("volume")).alias("number_procedures")
    )


def _cast_columns(df: DataFrame, integer_types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(_cast_expressions(integer_types))


def _cast_expressions(integer_types: Mapping[str, str]) -> dict[str, Column]:
    return {
        **{name: to_integer(name, dtype) for name, dtype in integer_types.items()},
        "zip_code": zip5(),
    }
