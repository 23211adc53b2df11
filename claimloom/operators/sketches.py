"""Approximate aggregations using mergeable sketches. Each scans once and shuffles only bounded-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.functions.numbers import sum_where
from claimloom.operators.columns import create_literal_df, union_by_name
from claimloom.operators.profile import count_missing

# 2**14 HyperLogLog registers: at most 16 KiB and a standard error of 0.8%.
SKETCH_PRECISION = 14
MERGE_BUCKETS = 256


def build_hll_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each group's non-null values for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    partial_sketches = _group_by_merge_bucket(df, keys).agg(
        _hll_sketch(value_col).alias("sketch")
    )
    return partial_sketches.groupBy(*columns(keys)).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact ``n_values`` and ``n_missing`` and an approximate distinct count."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(column(field.name)).alias("n_values"),
            count_missing(field).alias("n_missing"),
            _hll_sketch(field.name).alias("sketch"),
        )
        for field in df.schema
    ]
    partial_stats = (
        _group_by_merge_bucket(df)
        .agg(F.array(*column_stats).alias("lines"))
        .select(F.inline("lines"))
    )
    return (
        union_by_name(
            partial_stats,
            create_literal_df(df.sparkSession, ["column_name"], zip(df.columns)),
        )
        .groupBy("column_name")
        .agg(
            sum_where("n_values").alias("n_values"),
            sum_where("n_missing").alias("n_missing"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 4_000,
) -> DataFrame:
    """Return each group's exact ``n_rows`` and ``max_value``, and its quantiles within ``1 / accuracy`` rank error."""
    aggregated = df.groupBy(*columns(keys)).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(
            column(value_col), list(quantiles.values()), accuracy
        ).alias("_quantiles"),
        F.max(column(value_col)).alias("max_value"),
    )
    quantile_cols = [
        F.col("_quantiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return aggregated.select(*columns(keys), "n_rows", *quantile_cols, "max_value")


def frequent_values(
    df: DataFrame, column_names: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the most frequent values (heavy hitters) of each given column, with estimated row counts.

    Every value with at least ``min_share`` of the rows is reported, and none with less than half of that.
    The frequent-items sketch is sized so that its error stays well under a quarter of ``min_share``, and
    the threshold is set halfway between the two bounds.
    """
    max_reported = F.lit(math.ceil(2 / min_share) + 1)
    max_tracked = F.lit(math.ceil(50 / min_share))
    sketches = [
        F.call_function("approx_top_k_accumulate", col.cast("string"), max_tracked)
        for col in columns(column_names)
    ]
    partial_sketches = _group_by_merge_bucket(df).agg(
        F.count("*").alias("n_rows"),
        F.map_from_arrays(F.lit(list(column_names)), F.array(*sketches)).alias(
            "sketches"
        ),
    )
    merged_sketches = (
        partial_sketches.select(
            "n_rows", F.explode("sketches").alias("column_name", "sketch")
        )
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("n_rows").alias("total_rows"),
        )
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_reported)
    candidates = merged_sketches.select(
        "column_name",
        F.inline(top_items).alias("key_value", "approx_rows"),
        "total_rows",
    )
    return candidates.where(
        F.col("key_value").isNotNull()
        & (F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def _group_by_merge_bucket(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group for the first stage of a two-stage merge. A large scan produces too many sketches to merge in one task."""
    check_reserved_columns(df.columns, ["_lane"])
    return df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *columns(keys), "_lane"
    )


def _hll_sketch(column_name: str) -> Column:
    """Build an HLL sketch of a column. Hashing supports every type and keeps empty strings, which HLL would ignore."""
    value = column(column_name)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )
