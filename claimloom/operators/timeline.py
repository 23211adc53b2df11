"""Temporal operators: as-of joins, validity periods and interval merging."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.functions.times import gap_exceeds, time_bucket
from claimloom.operators.columns import union_by_name
from claimloom.operators.joins import materialize_distinct_keys, semi_join, anti_join
from claimloom.operators.keys import key_counts
from claimloom.operators.ordered import OrderedGroups
from claimloom.operators.salting import salted_lookup_join
from claimloom.scratch import materialize

SHORT_HISTORY_THRESHOLD = 100


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time_col: str,
    version_time_col: str,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Join each fact to the value columns of its key's latest version at or before the fact's timestamp.

    ``versions`` has one row per key and timestamp. Null timestamps sort first: an undated version is valid until
    the first dated one, and an undated fact matches only that version. Null keys never match.

    Histories of up to ``short_history_threshold`` versions are collected into one row and joined with a lookup.
    Any keys with longer histories are merged with their facts in time order.
    """
    value_cols = [
        name for name in versions.columns if name not in (*keys, version_time_col)
    ]
    check_reserved_columns(facts.columns, [*value_cols, "_version", "_history", "_tie"])
    for key in keys:
        versions = versions.where(column(key).isNotNull())
    version_struct = F.struct(*columns(value_cols)).alias("_version")
    versions = materialize(
        versions.select(
            *columns(keys),
            column(version_time_col).alias(fact_time_col),
            version_struct
        )
    )

    long_history_keys = materialize_distinct_keys(
        key_counts(versions, keys, "_history").where(
            F.col("_history") > short_history_threshold
        ),
        keys,
    )
    if long_history_keys.isEmpty():
        joined = _as_of_by_lookup(facts, versions, keys, fact_time_col)
    else:
        lookup_result = _as_of_by_lookup(
            *[anti_join(df, long_history_keys, keys) for df in (facts, versions)],
            keys,
            fact_time_col
        )
        merge_result = _as_of_by_merge(
            *[semi_join(df, long_history_keys, keys) for df in (facts, versions)],
            keys,
            fact_time_col
        )
        joined = union_by_name(lookup_result, merge_result)
    return joined.select(*columns(facts.columns), "_version.*")


def build_validity_periods(
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    deleted_col: str,
) -> DataFrame:
    """Collapse a state log into maximal periods in which a key exists with unchanged ``value_cols`` (SCD Type 2).

    ``states`` has one row per key and ``time_col``, with null timestamps sorting first. The boolean column
    ``deleted_col`` marks deletions. ``valid_from`` is inclusive; ``valid_to`` is exclusive and null for an
    open period.
    """
    state = F.struct(
        column(deleted_col),
        F.when(~column(deleted_col), F.struct(*columns(value_cols))).alias("values"),
    )
    periods = (
        OrderedGroups.of(states, keys, [time_col])
        .with_previous("_before", state)
        .where(~state.eqNullSafe(F.col("_before")))
        .with_next("valid_to", column(time_col))
        .rows()
    )
    return periods.where(~column(deleted_col)).select(
        *columns(keys),
        column(time_col).alias("valid_from"),
        "valid_to",
        *columns(value_cols)
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's time spans that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    An event is a zero-length span, and the output can be merged incrementally with later spans.

    Spans that start in the same time bucket of width ``max_gap`` always merge, so they are pre-aggregated before
    the shuffle. The window then processes at most one row per bucket, however many events a key has.
    """
    agg_exprs = [
        F.min(column(start_col)).alias(start_col),
        F.max(column(end_col)).alias(end_col),
    ]
    agg_exprs += [F.sum(column(name)).alias(name) for name in sum_cols]
    buckets = spans.groupBy(
        *columns(keys), time_bucket(column(start_col), max_gap).alias("_slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(*columns(keys)).orderBy("_slot")
    prev_max_end = F.max(column(end_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = buckets.withColumn(
        "_opens", gap_exceeds(prev_max_end, column(start_col), max_gap)
    )
    with_span_ids = with_start_flags.withColumn(
        "_span", F.count_if("_opens").over(window)
    )
    return with_span_ids.groupBy(*columns(keys), "_span").agg(*agg_exprs).drop("_span")


def _as_of_by_lookup(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    history_entry = F.struct(column(time_col).alias("since"), "_version")
    histories = versions.groupBy(*columns(keys)).agg(
        F.collect_list(history_entry).alias("_history")
    )
    eligible_versions = F.filter(
        "_history",
        lambda entry: entry["since"].isNull() | (entry["since"] <= column(time_col)),
    )
    joined = salted_lookup_join(facts, histories, keys, spread_by=facts.columns)
    return joined.withColumn("_version", F.array_max(eligible_versions)["_version"])


def _as_of_by_merge(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Union facts with versions and forward-fill the latest version in time order.

    A row hash breaks ties between facts, so even a burst at one timestamp is split across tasks.
    Versions have a null tiebreaker and sort first.
    """
    timeline = union_by_name(
        facts.withColumn("_tie", F.hash(*columns(facts.columns))), versions
    )
    forward_filled = OrderedGroups.of(timeline, keys, [time_col, "_tie"]).with_previous(
        "_version", F.col("_version")
    )
    return forward_filled.rows().where(F.col("_tie").isNotNull())
