"""Equi-joins that tolerate heavily skewed join keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimloom.functions.names import column, columns
from claimloom.functions.numbers import sum_where
from claimloom.operators.columns import create_literal_df, union_by_name
from claimloom.scratch import materialize

JOIN_STATUSES = ("both", "left_only", "right_only", "null_key")
MAX_BROADCAST_BYTES = 32 << 20
# Estimated size of one value in a broadcast table, including row and hash table overhead but excluding string data.
_BYTES_PER_VALUE = 24


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed join only if it reads directly from two shuffles of its own. It silently skips this
    optimization when one side was just grouped by the join key, or the result is grouped by it next, which
    applies to nearly every join here. Adding a hash of the keys to the join condition leaves the result
    unchanged but gives the join a partitioning that no adjacent aggregate shares. No join hint is applied:
    Spark broadcasts a side when its size is below the session's threshold.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Only an inner join can split its right side,
    so put the skewed side on the left.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    require_same_key_types(left, right, keys)

    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    left_keys = columns(key_aliases)
    right_keys = columns(key_aliases.values())
    key_conditions = [
        a.eqNullSafe(b) if nulls_match else a == b
        for a, b in zip(left_keys, right_keys)
    ]
    # Vary the seed so that consecutive joins on the same key do not share a partitioning either.
    seed = F.lit(zlib.crc32(repr((how, left.columns, right.columns)).encode()))
    condition = [
        F.xxhash64(seed, *left_keys) == F.xxhash64(seed, *right_keys),
        *key_conditions,
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``TypeError`` if join key types differ, since equal values of different types hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched}"
        )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` when broadcast. Triggers a full scan."""
    non_numeric_cols = [
        column(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    string_bytes = F.octet_length(
        F.concat_ws("", *[value.cast("string") for value in non_numeric_cols])
    )
    return df.agg(sum_where(string_bytes + _BYTES_PER_VALUE * len(df.columns))).first()[
        0
    ]


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if the size bound ``n_bytes`` fits ``MAX_BROADCAST_BYTES``, else a sort-merge join.

    Spark's own size estimate for a checkpoint can be far too high or too low.
    """
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def broadcast_if_few_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Apply :func:`broadcast_if_small` to at most ``n_rows`` rows containing only numbers and short identifiers."""
    return broadcast_if_small(df, n_rows * _BYTES_PER_VALUE * (len(df.columns) + 1))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a size-based join hint, for use as the right side of a join.

    Without the hint, Spark starts shuffling the left side before it detects that the right side is small.
    """
    materialized = materialize(df)
    return broadcast_if_small(materialized, estimate_size_bytes(materialized))


def materialize_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct keys. A small key set can then filter a large table without a shuffle."""
    return materialize_for_join(df.select(*columns(keys)).distinct())


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Left join ``facts`` to ``lookup``, which must have one row per key."""
    return skew_join(facts, lookup, keys, "left", nulls_match)


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return skew_join(
        df, other.select(*columns(keys)).distinct(), keys, "semi", nulls_match
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return skew_join(
        df, other.select(*columns(keys)).distinct(), keys, "anti", nulls_match
    )


def join_audit(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report key and row counts for a left join without running it, with one row per status in ``JOIN_STATUSES``.

    Both sides are counted per key in a single aggregation, so a key that would fan out costs only one row.
    ``joined_rows`` is the number of rows the left join would produce.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    unioned = union_by_name(
        left.select(*columns(keys))
        .toDF(*key_aliases)
        .withColumn("is_left", F.lit(True)),
        right.select(*columns(keys))
        .toDF(*key_aliases)
        .withColumn("is_left", F.lit(False)),
    )
    per_key = unioned.groupBy(*key_aliases).agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    n_left = F.col("left_rows")
    n_right = F.col("right_rows")
    has_null = F.array_contains(
        F.array(*[F.isnull(name) for name in key_aliases]), True
    )
    classified = per_key.select(
        F.when(has_null, "null_key")
        .when(n_right == 0, "left_only")
        .when(n_left == 0, "right_only")
        .otherwise("both")
        .alias("status"),
        (~has_null).cast("bigint").alias("n_keys"),
        n_left,
        n_right,
        F.when(has_null | (n_right == 0), n_left)
        .otherwise(n_left * n_right)
        .alias("joined_rows"),
    )
    statuses = create_literal_df(left.sparkSession, ["status"], zip(JOIN_STATUSES))
    sums = [sum_where(name).alias(name) for name in classified.columns[1:]]
    return union_by_name(classified, statuses).groupBy("status").agg(*sums)
