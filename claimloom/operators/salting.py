"""Salted joins that distribute the rows of hot keys across many tasks.

Adaptive query execution (AQE) detects skew by size in bytes. It misses keys whose rows are small but expensive,
because each has thousands of matches or heavy processing follows the join. These joins scan the left keys a
second time to count them. A hot key gets one salt per ``ROWS_PER_SALT`` rows and its right rows are replicated
for each salt, so the replicated rows stay small relative to the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.names import column, columns, check_reserved_columns
from claimloom.operators.joins import lookup_join, require_same_key_types
from claimloom.session import get_shuffle_partitions

ROWS_PER_SALT = 32
# Caps the broadcast list of hot keys. Any key cut off by this limit has under 1/5000 of the rows.
MAX_SALTED_KEYS = 5_000
# For skew detection, one left row counts as this many right rows.
LEFT_ROW_WEIGHT = 300


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    add_up: str | None = None,
    sample: DataFrame | None = None,
    count_left: str | None = None,
) -> DataFrame:
    """Run a salted ``inner`` or ``left`` many-to-many join.

    ``spread_by`` names columns that distinguish left rows with the same key; they are hashed to pick the salt.
    Right rows that differ only in the ``add_up`` column are pre-aggregated by summing it, reusing the join's shuffle.
    If ``count_left`` is set, duplicate left rows are also collapsed, with their count in a column of that name.
    If ``sample``, a subset of ``left``, is given, hot keys are detected from it. This affects only partitioning.

    The partition count is fixed because AQE would size it for the input rather than the output.
    Neither side is broadcast: Spark would estimate its size from the compressed files, before rows are replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type: {how}")
    salted_left, salted_right = (
        df.repartition(
            get_shuffle_partitions(left.sparkSession), *columns(keys), "_salt"
        )
        for df in _add_salt(left, right, keys, F.xxhash64(*columns(spread_by)), sample)
    )
    if count_left:
        salted_left = salted_left.groupBy(*columns(salted_left.columns)).agg(
            F.count("*").alias(count_left)
        )
    if add_up:
        salted_right = salted_right.groupBy(
            *columns(salted_right.drop(add_up).columns)
        ).agg(F.sum(column(add_up)).alias(add_up))
    return salted_left.join(salted_right.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Left join ``facts`` to ``lookup``, which has one row per key, salting the hot keys.

    The salt includes the partition ID, so rows with equal ``spread_by`` values stay spread across tasks.
    It is deterministic, so a retried task computes the same salt.
    """
    salted_facts, salted_lookup = _add_salt(
        facts, lookup, keys, F.xxhash64(*columns(spread_by), F.spark_partition_id())
    )
    return lookup_join(salted_facts, salted_lookup, [*keys, "_salt"], nulls_match).drop(
        "_salt"
    )


def has_skewed_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Eagerly count the keys on both sides and return a predicate matching keys with too many rows for one task.

    Null is treated as a key. The predicate is never null and has the same value for all rows of a key on both sides.
    """
    require_same_key_types(left, right, keys)
    key_hash = F.xxhash64(*columns(keys))
    weighted_rows = (
        left.select(key_hash, F.lit(LEFT_ROW_WEIGHT))
        .union(right.select(key_hash, F.lit(1)))
        .toDF("key", "weight")
    )
    key_weights = weighted_rows.groupBy("key").agg(F.sum("weight").alias("weight"))
    skewed_keys = key_weights.where(
        F.col("weight") > ROWS_PER_SALT * LEFT_ROW_WEIGHT
    ).orderBy(F.desc("weight"), "key")
    return key_hash.isin(
        [row.key for row in skewed_keys.limit(MAX_SALTED_KEYS).collect()]
    )


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_hash: Column,
    sample: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: each left row gets one of its key's salts, and right rows are replicated for all."""
    check_reserved_columns(
        [*left.columns, *right.columns], ["_salt", "_salts", "_hot_key"]
    )
    require_same_key_types(left, right, keys)
    key_hash = F.xxhash64(*columns(keys))
    key_counts = (
        (left if sample is None else sample)
        .groupBy(key_hash.alias("_hot_key"))
        .agg(F.count("*").alias("_salts"))
    )
    frequent_keys = key_counts.where(F.col("_salts") > ROWS_PER_SALT).orderBy(
        F.desc("_salts"), "_hot_key"
    )
    n_salts = F.least(
        F.ceil(F.col("_salts") / ROWS_PER_SALT),
        F.lit(8 * get_shuffle_partitions(left.sparkSession)),
    )
    hot_keys = F.broadcast(
        frequent_keys.limit(MAX_SALTED_KEYS).withColumn("_salts", n_salts)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Both sides join the hot keys the same way, so Spark computes and broadcasts them only once.
        return (
            df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    return with_salt(left, F.pmod(row_hash, salt_count)), with_salt(
        right, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
