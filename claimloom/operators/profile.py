"""Exact column statistics for any table with a flat schema."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from claimloom.functions.missing import is_missing
from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.functions.numbers import percent, to_integer, sum_where
from claimloom.functions.times import format_utc_timestamp
from claimloom.operators.columns import (
    TEMPORAL_TYPES,
    drop_columns_by_type,
    create_literal_df,
    union_by_name,
)
from claimloom.operators.keys import key_counts
from claimloom.operators.ranking import top_k

STATISTICS = ("count", "min", "max", "count_distinct", "missing_cnt")


def count_missing(field: StructField) -> Column:
    """Return an aggregate expression that counts the missing values in ``field``."""
    return F.count_if(is_missing(column(field.name), field.dataType))


def missing_counts(df: DataFrame, include_temporal: bool = False) -> DataFrame:
    """Return a single row of missing-value counts per column. Dates and timestamps are skipped by default."""
    selected = df if include_temporal else drop_columns_by_type(df, TEMPORAL_TYPES)
    if not selected.columns:
        raise ValueError("the table has no columns to count")
    return selected.agg(
        *[count_missing(field).alias(field.name) for field in selected.schema]
    )


def rank_columns_by_missing(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing-value count and percentage, ranked by descending count."""
    per_column = F.map_from_arrays(
        F.lit(df.columns), F.array(*[count_missing(field) for field in df.schema])
    )
    counts = df.agg(F.count("*").alias("n_rows"), per_column.alias("missing"))
    report = counts.select(
        "n_rows", F.explode("missing").alias("column_name", "n_missing")
    ).select(
        "column_name",
        "n_missing",
        percent(F.col("n_missing"), F.col("n_rows")).alias("pct_missing"),
    )
    return top_k(report, [F.desc("n_missing"), F.asc("column_name")], len(df.columns))


def column_statistics(df: DataFrame, stats: Sequence[str] = STATISTICS) -> DataFrame:
    """Compute the requested statistics in a single scan, returning one row per ``column_name``.

    ``count`` and ``count_distinct`` ignore nulls. ``min`` and ``max`` are computed in the column's native type
    and returned as strings, with timestamps in UTC. Only ``count_distinct`` requires a shuffle.
    """
    if not stats or not set(stats) <= set(STATISTICS):
        raise ValueError(f"choose statistics from {STATISTICS}, not {list(stats)}")
    if "count_distinct" not in stats:
        stat_structs = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                *_build_stat_aggregates(stats, [field], F.lit(1)),
            )
            for field in df.schema
        ]
        return df.agg(F.array(*stat_structs).alias("lines")).select(F.inline("lines"))

    cells = _unpivot_cells(df)
    all_columns = create_literal_df(
        df.sparkSession, ["position"], zip(range(len(df.columns)))
    )
    value_counts = union_by_name(key_counts(cells, cells.columns), all_columns)
    per_column = value_counts.groupBy("position").agg(
        *_build_stat_aggregates(stats, cells.schema[1:], F.col("n_rows"))
    )
    return per_column.select(
        F.lit(df.columns)[F.col("position")].alias("column_name"), "*"
    ).drop("position")


def profile(
    df: DataFrame, names: Sequence[str] | None = None, stats: Sequence[str] = STATISTICS
) -> DataFrame:
    """Pivot :func:`column_statistics` to one row per statistic, named in ``summary``, with all values as strings."""
    names = list(names or df.columns)
    check_reserved_columns(names, ["summary"])
    per_column = column_statistics(df.select(*columns(names)), stats)
    string_stats = [F.col(stat).cast("string") for stat in per_column.columns[1:]]
    unpivoted = per_column.unpivot("column_name", string_stats, "summary", "result")
    pivot_aggs = [
        F.max(F.when(F.col("column_name") == name, F.col("result"))).alias(name)
        for name in names
    ]
    return unpivoted.groupBy("summary").agg(*pivot_aggs)


def profile_cast_losses(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Report per-column data loss from casting string columns to the integer types in ``target_types``.

    ``n_lost`` counts values that become null, and ``n_changed`` those whose string representation changes.
    If ``distinct_after`` is less than ``distinct_before``, values are lost or collide. Each distinct string
    is cast only once.
    """
    cells = F.map_from_arrays(
        F.lit(list(target_types)), F.array(*columns(target_types))
    )
    value_counts = key_counts(
        df.select(F.explode(cells).alias("column_name", "text")).dropna(),
        ["column_name", "text"],
    )
    text, number = F.col("text"), F.col("number")
    converted = F.coalesce(
        *[
            F.when(F.col("column_name") == name, to_integer(text, dtype))
            for name, dtype in target_types.items()
        ]
    )
    all_columns = create_literal_df(df.sparkSession, ["column_name"], zip(target_types))
    return (
        union_by_name(value_counts.withColumn("number", converted), all_columns)
        .groupBy("column_name")
        .agg(
            sum_where("n_rows").alias("n_values"),
            sum_where("n_rows", where=number.isNull()).alias("n_lost"),
            sum_where("n_rows", where=number.cast("string") != text).alias("n_changed"),
            F.count(text).alias("distinct_before"),
            F.count_distinct(number).alias("distinct_after"),
        )
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the source column's ``position`` and one slot column per data type.

    Multiple ``count_distinct`` calls in one aggregation would copy the entire row once per column. Unpivoting
    keeps the cost linear in the number of columns.
    """
    types = list(dict.fromkeys(field.dataType for field in df.schema))

    def build_cell_struct(position: int, field: StructField) -> Column:
        values = [
            column(field.name) if dtype == field.dataType else F.lit(None).cast(dtype)
            for dtype in types
        ]
        slots = [value.alias(f"slot_{index}") for index, value in enumerate(values)]
        return F.struct(F.lit(position).alias("position"), *slots)

    return df.select(
        F.inline(
            F.array(*[build_cell_struct(*entry) for entry in enumerate(df.schema)])
        )
    )


def _build_stat_aggregates(
    stats: Sequence[str], slots: Sequence[StructField], weight: Column
) -> list[Column]:
    """Build aggregates for rows that each hold a single value in one of ``slots``, occurring ``weight`` times."""
    any_not_null = reduce(or_, [column(slot.name).isNotNull() for slot in slots])
    all_missing = reduce(
        and_, [is_missing(column(slot.name), slot.dataType) for slot in slots]
    )
    aggregates = {
        "count": sum_where(weight, where=any_not_null),
        "min": F.coalesce(
            *[_cast_to_string(F.min(column(slot.name)), slot) for slot in slots]
        ),
        "max": F.coalesce(
            *[_cast_to_string(F.max(column(slot.name)), slot) for slot in slots]
        ),
        "count_distinct": F.count_if(any_not_null),
        "missing_cnt": sum_where(weight, where=all_missing),
    }
    return [aggregates[stat].alias(stat) for stat in dict.fromkeys(stats)]


def _cast_to_string(value: Column, field: StructField) -> Column:
    return (
        format_utc_timestamp(value)
        if isinstance(field.dataType, TimestampType)
        else value.cast("string")
    )
