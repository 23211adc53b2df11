"""Tests that rows packed to reduce shuffle size round-trip unchanged."""

from itertools import product

import pytest
from claimloom.plans.summary import count_events, build_procedure_summary
from claimloom.schemas import SUMMARY_KEY
from tests.compare import to_multiset
from tests.made_up import table

LABELLED_ROWS = [
    (1, "a", None),
    (2, None, "a"),
    (3, None, None),
    (4, "", "a"),
    (4, "", "a"),
]


def test_locations_equal_after_type_conversion_are_aggregated_in_one_task(
    spark, spread_out
):
    columns = [
        "npi",
        "group_practice_pac_id",
        "graduation_year",
        "hospital_affiliation_ccn_5",
        "zip_code",
        "hcpcs_code",
    ]
    variants = product(
        ["1", " 01"],
        [None, "X"],
        ["1998", "1998.0"],
        ["7", "07"],
        ["00501", "005019999"],
        ["J", "K"],
    )
    events_df = table(
        spark, SUMMARY_KEY, [dict(zip(columns, variant)) for variant in variants]
    )
    summary_df = build_procedure_summary(
        count_events(events_df, 5, with_place_hash=True), n_tasks=5
    )
    assert summary_df.columns == [*SUMMARY_KEY, "number_procedures"]
    assert to_multiset(summary_df.select(*columns, "number_procedures")) == to_multiset(
        [(1, None, 1998, 7, "00501", None, 64)]
    )
