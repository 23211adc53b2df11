"""Tests for reports and audits on small inputs with hand-computed expected results."""

import pytest

from claimloom.queries import audits, reports
from tests.compare import to_multiset
from tests.made_up import at, write_tables

MINUTES_PER_DAY = 1440
NORTH_LOCATION = {
    "group_practice_pac_id": "10",
    "state": "XA",
    "line_1_street_address": "1 A ST",
    "zip_code": "004170001",
}


def clinician(
    npi: str | None,
    graduation_year: str | None = None,
    hospitals: tuple = (),
    **overrides,
) -> dict:
    affiliations = {
        f"hospital_affiliation_{field}_{slot}": value
        for slot, hospital in enumerate(hospitals, start=1)
        for field, value in zip(("ccn", "lbn"), hospital)
    }
    return {
        "npi": npi,
        "graduation_year": graduation_year,
        "medical_school_name": graduation_year and "WEST",
        **NORTH_LOCATION,
        **affiliations,
        **overrides,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    providers = [
        clinician(
            "1", "1999.0", [("01", "MERCY"), ("01", "GRACE")], primary_specialty="EYES"
        ),
        clinician(
            "1",
            "1981",
            [("01", None)],
            line_1_street_address="2 B ST",
            secondary_specialty_1="EYES",
        ),
        clinician(
            "2",
            "1990",
            [("2F", None), ("01", None)],
            secondary_specialty_4="EYES",
            zip_code="004170002",
        ),
        clinician(
            "3", organization_legal_name="NORTH", number_of_group_practice_members="9"
        ),
        clinician(None, None, [("01", "MERCY")], organization_legal_name="North")
        | {"number_of_group_practice_members": "10"},
    ]
    billing_lines = [
        ("1", "O", "J1", "shot", "Y", "0.5", None),
        ("1", "O", "J2", "pill", "Y", "1.5", None),
        ("2", "O", "100", "visit", "N", "1", None),
        ("2", "O", "200", "void", "N", "-4", None),
    ]
    scores = [
        ("1", "own", "9"),
        ("1", "group", "80"),
        ("2", "own", "40"),
        ("2", "group", " 40 "),
        ("3", "own", "N/A"),
    ]
    tables = {
        "providers_raw": providers,
        "utilization_raw": billing_lines,
        "quality_raw": scores,
    }
    return write_tables(tmp_path_factory.mktemp("reports"), tables)


@pytest.mark.parametrize(
    "query, expected",
    [
        (
            reports.hospital_summary,
            [("01", "GRACE", 2, 4, 60.0), ("2F", None, 1, 1, 40.0)],
        ),
        (reports.specialty_coverage, [("XA", "00417", "EYES", 1, 1)]),
        (reports.practice_scorecard, [("10", "North", 2, 3, 4, 2, 60.0, 70.0)]),
        (
            reports.quality_by_school,
            [("WEST", 1990, 2, 2, 60.0, 60.0), (None, None, 1, 0, None, None)],
        ),
        (audits.summary_key_check, [(1, 10, None, 4, 2, 2, 6)]),
        (audits.quality_score_conflicts, [("1", 2, 9.0, 80.0)]),
        (audits.practice_size_check, [("10", 10, 3, 7)]),
        (
            audits.profile_joined_services,
            [
                ("count", "7", "8", "8", "8", "8"),
                ("min", "1", "10", "004170001", "100", "N"),
                ("max", "3", "10", "004170002", "none", "none"),
                ("count_distinct", "3", "1", "2", "5", "3"),
                ("missing_cnt", "1", "0", "0", "0", "0"),
            ],
        ),
    ],
)
def test_report_returns_expected_rows(spark, folder, query, expected):
    assert to_multiset(query(spark, folder)) == to_multiset(expected)


def test_outliers_must_exceed_iqr_fence_and_have_at_least_ten_peers(spark, tmp_path):
    # For code A, Q1 (3rd of 10 volumes) is 2 and Q3 (8th) is 4, so the upper fence is 10.
    volumes = {"A": [1, 1, 2, 3, 3, 3, 3, 4, 10, 10.1], "B": [1] * 8 + [999]}
    billing_lines = [
        (str(npi), "O", code, None, None, str(n), None)
        for code in volumes
        for npi, n in enumerate(volumes[code])
    ]
    providers = [
        {"npi": str(npi), "primary_specialty": "EYES"} for npi in [*range(10), 0]
    ]
    input_dir = write_tables(
        tmp_path, {"providers_raw": providers, "utilization_raw": billing_lines}
    )
    assert to_multiset(reports.billing_outliers(spark, input_dir)) == to_multiset(
        [("9", "A", "EYES", 11, 10, 2, 4)]
    )
