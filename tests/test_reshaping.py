"""Tests for operators that rename columns, change a table's grain, or expand or rank rows."""

import math

import pytest
from pyspark.sql import functions as F

from claimloom.operators.columns import (
    normalize_columns,
    normalize_names,
    union_with_label,
    union_by_name,
)
from claimloom.operators.grain import (
    expand_grouping_sets,
    merge_duplicates,
    dedupe,
    aggregate_to_grain,
)
from claimloom.operators.ranking import most_frequent, top_k
from tests.compare import to_multiset
from tests.made_up import table


def test_normalize_columns_only_lowercases_and_replaces_spaces(spark):
    df = table(spark, "a, b, c", []).toDF("NPI", " Org PAC ID", "A.b  C")
    assert normalize_columns(df).columns == ["npi", "_org_pac_id", "a.b__c"]


@pytest.mark.parametrize("names", [["A B", "a_b"], ["Long Name", "short"]])
def test_rejects_column_name_collisions(names):
    with pytest.raises(ValueError, match="collide"):
        normalize_names(names, {"long_name": "short"})


def test_unions_match_columns_by_name_and_keep_duplicates(spark):
    ab_df = table(spark, "a, b", [("1", "2")])
    ba_df = table(spark, "b, a", [("2", "1")])
    assert to_multiset(union_by_name(ab_df, ba_df, ab_df.drop("a"))) == to_multiset(
        [("1", "2"), ("1", "2"), (None, "2")]
    )
    assert to_multiset(
        union_with_label("side", {"x": ab_df, "y": ba_df})
    ) == to_multiset([("x", "1", "2"), ("y", "1", "2")])
    with pytest.raises(ValueError, match="rename"):
        union_with_label("A", {"x": ab_df})


def test_merge_duplicates_takes_lexicographic_max_per_column(spark):
    df = table(
        spark,
        "k.ey, phone, suite",
        [(None, "555", None), (None, None, "9"), (None, None, "10")],
    )
    merged_df = merge_duplicates(df, ["k.ey"])
    assert (
        to_multiset(merged_df)
        == to_multiset(merge_duplicates(merged_df, ["k.ey"]))
        == to_multiset([(None, "555", "9")])
    )


def test_aggregate_to_grain_sums_exactly_and_ignores_non_numeric_values(spark):
    df = table(
        spark,
        "key, n",
        [("a", "0.1"), ("a", "2.7"), ("a", "0.2"), ("a", "1,234"), ("b", "NaN")],
    )
    assert to_multiset(aggregate_to_grain(df, ["key"], sums=["n"])) == to_multiset(
        [("a", 3.0), ("b", None)]
    )


def test_dedupe_keeps_one_whole_row(spark):
    df = table(
        spark,
        "source, key, score double",
        [("z", "a", 9.0), ("y", "a", 10.0), ("zz", "a", None)],
    )
    assert to_multiset(dedupe(df, ["key"], prefer=["score"])) == to_multiset(
        [("y", "a", 10.0)]
    )
    assert to_multiset(dedupe(df, ["key"])) == to_multiset([("zz", "a", None)])


def test_grouping_sets_null_out_unused_keys(spark):
    expanded_df = expand_grouping_sets(
        table(spark, "a, b", [("1", "2")]),
        "level",
        {"all": [], "a": ["a"], "ab": ["a", "b"]},
    )
    assert to_multiset(expanded_df) == to_multiset(
        [(None, None, "all"), ("1", None, "a"), ("1", "2", "ab")]
    )


def test_rankings_break_ties_by_value(spark):
    df = table(
        spark,
        "key, value",
        [("a", "y"), ("a", "x"), ("a", None), ("a", None), (None, "z"), ("b", None)],
    )
    assert to_multiset(most_frequent(df, ["key"], "value")) == to_multiset(
        [("a", "x"), (None, "z")]
    )
    assert to_multiset(top_k(df, [F.desc("value")], 2)) == to_multiset(
        [(None, "z", 1), ("a", "y", 2)]
    )
    assert to_multiset(top_k(df, [F.desc("value")], 1, ["key"])) == to_multiset(
        [(None, "z", 1), ("a", "y", 1), ("b", None, 1)]
    )
