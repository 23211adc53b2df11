"""Tests for dashboard queries on a small set of clinicians, with hand-computed expected rows."""

from functools import cache

import pytest

from claimloom.plans.dashboard import PANELS, SCOPES
from claimloom.queries import dashboard
from claimloom.scratch import materialize
from tests.compare import to_multiset
from tests.made_up import write_tables

LOCATION_COLUMNS = (
    "npi",
    "state",
    "zip_code",
    "group_practice_pac_id",
    "organization_legal_name",
)
LOCATIONS = [
    # Clinician 1 has two locations that differ only in ZIP+4, so their volume is double-counted there.
    ("1", "XA", "004170001", "10", "North Health", "EYES", "OTHER"),
    ("1", "XA", "004170002", "10", "North Health", "EYES", "OTHER"),
    ("2", "XA", "00500", "10", "North Clinic", "FEET", None),
    ("3", None, "00417", None, "Solo Health", "EYES", "WEST"),
    ("idle", "XA", "00417", "30", "Idle Health", "HANDS", "WEST"),
]
BILLING_LINES = [
    ("1", "O", "A", "visit", "N", "0.5", None),
    ("1", "F", "A", "visit", "N", "2.1", None),
    ("1", "O", "J1", "shot", "Y", "1", None),
    ("2", "O", "J2", "lower-case flag", "y", "2", None),
    ("3", "O", None, None, None, "2", None),
    ("idle", "O", "A", "visit", "N", "0", None),
    ("unlisted", "O", "A", "visit", "N", "99", None),
]


def write_dashboard_inputs(input_dir, locations, billing_lines) -> str:
    providers = [
        dict(zip([*LOCATION_COLUMNS, "primary_specialty", "medical_school_name"], row))
        for row in locations
    ]
    return write_tables(
        input_dir, {"providers_raw": providers, "utilization_raw": billing_lines}
    )


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    input_dir = write_dashboard_inputs(
        tmp_path_factory.mktemp("dashboard"), LOCATIONS, BILLING_LINES
    )
    return cache(
        lambda name, *args: materialize(
            getattr(dashboard, name)(spark, input_dir, *args)
        )
    )


def test_drug_indicator_is_case_sensitive_and_null_state_forms_own_group(result):
    assert to_multiset(result("procedure_mix_state")) == to_multiset(
        [
            ("XA", "A", "visit", 6, 75.0),
            ("XA", "J2", "lower-case flag", 2, 25.0),
            (None, "none", "none", 2, 100.0),
        ]
    )
    assert to_multiset(result("drug_mix_state")) == to_multiset(
        [("XA", "J1", "shot", 2, 100.0)]
    )


def test_zip_scope_groups_by_state_and_practice_scope_excludes_solo_clinicians(result):
    assert to_multiset(result("top_specialties_zip")) == to_multiset(
        [
            ("XA", "00417", "EYES", 1, 1),
            ("XA", "00500", "FEET", 1, 1),
            (None, "00417", "EYES", 1, 1),
        ]
    )
    assert to_multiset(result("procedure_mix_practice")) == to_multiset(
        [
            ("10", "North Health", "A", "visit", 6, 100.0),
            ("10", "North Clinic", "J2", "lower-case flag", 2, 100.0),
        ]
    )
    assert to_multiset(result("top_schools_practice")) == to_multiset(
        [("10", "North Health", "OTHER", 1, 1)]
    )


@pytest.mark.parametrize("name", ["top_specialties_state", "top_schools_state"])
def test_top_ten_breaks_ties_by_ascending_code_point(spark, tmp_path, name):
    labels = ["z", "z", *"ABCDEFGH", "a", "Z", "É", None, None, None]
    locations = [
        (str(npi), "XA", None, None, None, label, label)
        for npi, label in enumerate(labels)
    ]
    input_dir = write_dashboard_inputs(
        tmp_path,
        locations,
        [(row[0], "O", "A", "visit", "N", f"{row[0]}1", None) for row in locations],
    )
    expected = [
        ("XA", label, 2 if label == "z" else 1, rank)
        for rank, label in enumerate("zABCDEFGHZ", start=1)
    ]
    assert to_multiset(getattr(dashboard, name)(spark, input_dir)) == to_multiset(
        expected
    )


def test_page_lookup_by_state_practice_name_and_zip_code(result):
    expected_page = [
        ("procedure", "A", "visit", 6, 75.0, None),
        ("procedure", "J2", "lower-case flag", 2, 25.0, None),
        ("drug", "J1", "shot", 2, 100.0, None),
        ("specialty", None, "EYES", 1, None, 1),
        ("specialty", None, "FEET", 1, None, 2),
        ("school", None, "OTHER", 1, None, 1),
    ]
    assert (
        to_multiset(result("lookup_state"))
        == to_multiset(result("lookup_practice", "10"))
        == to_multiset(expected_page)
    )
    for search_term in ("hEALTH", "north "):
        assert to_multiset(
            result("lookup_practice_by_name", search_term)
        ) == to_multiset(("10", "North Health", *row) for row in expected_page)
    assert result("lookup_practice_by_name", "N%h").isEmpty()
    assert to_multiset(
        result("lookup_zip")
        .where("panel IN ('procedure', 'specialty')")
        .select("label", "n", "pct")
    ) == to_multiset([("visit", 6, 75.0), ("none", 2, 25.0), ("EYES", 2, None)])


def test_state_vs_national_mix(result):
    assert to_multiset(result("state_vs_national_mix")) == to_multiset(
        [
            ("XA", "procedure", "A", 6, 75.0, 60.0, 1.25),
            ("XA", "procedure", "J2", 2, 25.0, 20.0, 1.25),
            (None, "procedure", "none", 2, 100.0, 20.0, 5.0),
            ("XA", "drug", "J1", 2, 100.0, 100.0, 1.0),
        ]
    )


@pytest.mark.parametrize("scope", SCOPES)
def test_extract_matches_individual_panel_queries(result, scope):
    for panel, report in zip(
        PANELS,
        ["procedure_mix", "drug_mix", "top_specialties", "top_schools"],
        strict=True,
    ):
        value_columns = (
            ["hcpcs_code", "label", "n", "pct"]
            if report.endswith("mix")
            else ["label", "n", "rank"]
        )
        panel_df = result("dashboard_refresh_job").where(
            f"scope = '{scope}' AND panel = '{panel}'"
        )
        assert (
            to_multiset(panel_df.select(*SCOPES[scope], *value_columns))
            == to_multiset(result(f"{report}_{scope}"))
            != {}
        )
