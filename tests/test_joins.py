"""Tests that join operators match Spark's built-in joins and balance a skewed key holding a third of the rows."""

import pytest
from pyspark.sql import functions as F

from claimloom.operators.joins import (
    broadcast_if_few_rows,
    join_audit,
    lookup_join,
    semi_join,
    materialize_for_join,
    skew_join,
    anti_join,
)
from claimloom.operators.salting import fan_out_join, has_skewed_key, salted_lookup_join
from claimloom.session import session_settings
from tests.compare import to_multiset, largest_partition_share, get_physical_plan
from tests.made_up import table


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and about a tenth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 1000)
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def values(spark):
    """Return a lookup table with one row per key, produced directly by an aggregation on the join key."""
    return (
        spark.range(1800)
        .groupBy((F.col("id") % 900).alias("key"))
        .agg(F.max("id").alias("value"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_builtin_join(facts, values, how):
    expected_df = facts.join(values, "key", how)
    assert to_multiset(
        skew_join(facts, values, ["key"], how).select(expected_df.columns)
    ) == to_multiset(expected_df)


def test_null_safe_matching_is_opt_in(spark):
    left_df = table(spark, "a, b", [(None, "x"), ("x", None), ("x", "x")])
    right_df = table(spark, "a, b", [(None, "x"), (None, "x")])
    assert to_multiset(semi_join(left_df, right_df, ["a", "b"])) == to_multiset([])
    assert to_multiset(
        semi_join(left_df, right_df, ["a", "b"], nulls_match=True)
    ) == to_multiset([(None, "x")])
    assert to_multiset(
        anti_join(left_df, right_df, ["a", "b"], nulls_match=True)
    ) == to_multiset([("x", None), ("x", "x")])


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(table(spark, "key int", []), table(spark, "key bigint", []), ["key"])


def test_aqe_splits_skewed_partitions_in_chained_joins(
    spark, spread_out, facts, values
):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_skew_thresholds):
        result_df = lookup_join(
            lookup_join(facts, values, ["key"]), values.toDF("key", "other"), ["key"]
        )
        baseline_df = facts.join(values, "key", "left")
        assert len(result_df.collect()) == len(baseline_df.collect())
    assert get_physical_plan(result_df).count("skew=true") == 2
    assert get_physical_plan(baseline_df).count("skew=true") == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_builtin_join_with_balanced_partitions(
    spark, spread_out, facts, how
):
    right_df = spark.range(2700).select(
        (F.col("id") % 900).alias("key"), F.col("id").alias("partner")
    )
    result_df = fan_out_join(facts, right_df, ["key"], ["id"], how)
    baseline_df = facts.join(right_df, "key", how)
    assert to_multiset(result_df) == to_multiset(baseline_df)
    assert (
        largest_partition_share(result_df)
        < 0.2
        < 0.33
        < largest_partition_share(baseline_df)
    )


def test_detects_skewed_keys_on_either_side(facts, values):
    for left_df, right_df, expected_keys in (
        (facts, values, {0, None}),
        (values, facts, {0}),
        (values, values, set()),
    ):
        is_skewed = has_skewed_key(left_df, right_df, ["key"])
        assert {
            key for (key,) in to_multiset(facts.where(is_skewed).select("key"))
        } == expected_keys
        assert facts.where(is_skewed.isNull()).isEmpty()


def test_salted_lookup_distributes_hot_and_null_keys(spread_out, facts, values):
    result_df = salted_lookup_join(facts, values, ["key"], ["id"])
    assert to_multiset(result_df) == to_multiset(
        facts.join(values, "key", "left").select(result_df.columns)
    )
    assert largest_partition_share(result_df) < 0.2


def test_salted_lookup_distributes_duplicate_rows(spark, spread_out, values):
    duplicates_df = spark.range(20_000, numPartitions=40).select(
        (F.col("id") * 0).alias("key")
    )
    result_df = salted_lookup_join(duplicates_df, values, ["key"], ["key"])
    assert to_multiset(result_df) == {(0, 900): 20_000}
    assert largest_partition_share(result_df) < 0.4


def test_broadcasts_only_when_row_count_is_small(spread_out, facts, values):
    assert "Broadcast" in get_physical_plan(
        lookup_join(facts, broadcast_if_few_rows(values, 900), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(facts, broadcast_if_few_rows(values, 10**9), ["key"])
    )


def test_does_not_broadcast_few_rows_with_long_strings(spread_out, facts, values):
    for length, expect_broadcast in ((10, True), (50_000, False)):
        padded_df = materialize_for_join(
            values.withColumn("value", F.lpad("value", length, "x"))
        )
        assert (
            "Broadcast" in get_physical_plan(lookup_join(facts, padded_df, ["key"]))
        ) == expect_broadcast


def test_join_audit_accounts_for_every_row(spark):
    left_df = table(spark, "key", zip(["a", "a", "b", None]))
    right_df = table(spark, "key", zip(["a", "a", "a", None, None]))
    assert to_multiset(join_audit(left_df, right_df, ["key"])) == to_multiset(
        [
            ("both", 1, 2, 3, 6),
            ("left_only", 1, 1, 0, 1),
            ("right_only", 0, 0, 0, 0),
            ("null_key", 0, 1, 2, 1),
        ]
    )
