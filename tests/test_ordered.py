"""Brute-force checks for operators that sort large groups. In each test, one key spans several partitions."""

import math
import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from claimloom.operators.ordered import OrderedGroups
from claimloom.operators.timeline import as_of_join, merge_spans, build_validity_periods
from tests.compare import to_multiset, largest_partition_share
from tests.made_up import at, table

pytestmark = pytest.mark.usefixtures("spread_out")
SKEWED_KEYS = ["hot"] * 6 + ["a", "z", None]


def test_splits_skewed_group_into_balanced_partitions(spark):
    df = spark.range(8000).select(F.lit("hot").alias("key"), "id")
    ordered_groups = OrderedGroups.of(df, ["key"], ["id"])
    assert largest_partition_share(ordered_groups.rows()) < 0.2
    assert (
        ordered_groups.with_sum_before("before", F.lit(1))
        .rows()
        .where("before <> id")
        .isEmpty()
    )


@pytest.mark.parametrize("short_history", [0, 4, 100])
def test_as_of_join_selects_latest_version(spark, short_history):
    rng = random.Random(1)
    facts = [
        (rng.choice(SKEWED_KEYS), rng.choice([None, 50, *range(100)]))
        for _ in range(400)
    ] + [("hot", 70)] * 200
    version_keys = {
        (rng.choice(SKEWED_KEYS), rng.randrange(100)) for _ in range(12)
    } | {("hot", None), ("hot", 70), (None, 0)}
    versions = [
        (key, time, rng.choice([None, rng.randrange(1000)]))
        for key, time in sorted(version_keys, key=str)
    ]

    def get_value_as_of(key, time):
        candidates = [
            v
            for v in versions
            if key
            and v[0] == key
            and (v[1] is None or (time is not None and v[1] <= time))
        ]
        return max(
            candidates,
            key=lambda version: -1 if version[1] is None else version[1],
            default=[None] * 3,
        )[2]

    history_df = table(spark, "key, since int, value int", versions)
    joined_df = as_of_join(
        table(spark, "key, time int", facts),
        history_df,
        ["key"],
        "time",
        "since",
        short_history,
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, time, get_value_as_of(key, time)) for key, time in facts
    )


def test_validity_periods_merge_unchanged_states(spark):
    rng = random.Random(2)
    log_lengths = {"hot": 300, "a": 5, None: 20}
    logs = {
        key: [
            (time, rng.choice(["x"] * 30 + [None, "y"]), rng.random() < 0.05)
            for time in [None, *range(n)]
        ]
        for key, n in log_lengths.items()
    }
    expected = []
    for key, log in logs.items():
        transitions = [
            next(group)
            for _, group in groupby(
                log, lambda state: "absent" if state[2] else state[1]
            )
        ]
        end_times = [time for time, _, _ in transitions[1:]] + [None]
        expected += [
            (key, time, end, value)
            for (time, value, is_deleted), end in zip(transitions, end_times)
            if not is_deleted
        ]

    states_df = table(
        spark,
        "key, time int, value, gone boolean",
        [(key, *s) for key, log in logs.items() for s in log],
    )
    assert to_multiset(
        build_validity_periods(states_df, ["key"], "time", ["value"], "gone")
    ) == to_multiset(expected)


def test_merges_spans_within_max_gap(spark):
    spans = [
        ("a", 0, 0),
        ("a", 30, 30),
        ("a", 60.01, 200),
        ("a", 70, 80),
        ("a", 229, 229),
        ("b", 15, 15),
    ]
    spans_df = table(
        spark,
        "key, start timestamp, end timestamp, n bigint",
        [(k, at(s), at(e), 1) for k, s, e in spans],
    )
    merged_df = merge_spans(
        spans_df, ["key"], "start", "end", timedelta(minutes=30), ["n"]
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            ("a", at(0), at(30), 2),
            ("a", at(60.01), at(229), 3),
            ("b", at(15), at(15), 1),
        ]
    )
