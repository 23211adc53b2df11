"""Builders for small test tables. All names, numbers and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimloom.schemas import (
    BILLING_LINE_KEY,
    TRACKED_ATTRIBUTES,
    LOCATION_KEY,
    RAW_DIRECTORY_COLUMNS,
    REQUIRED_COLUMNS,
    SERVICE_COUNT_COLUMNS,
    SERVICE_LABEL_COLUMNS,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
VERSION_COLUMNS = ("update_id bigint", "changed_at timestamp")
SOURCE_SCHEMAS = {
    "providers_raw": RAW_DIRECTORY_COLUMNS,
    "utilization_raw": (
        "national_provider_identifier",
        *REQUIRED_COLUMNS["utilization"][1:],
    ),
    "quality_raw": ("npi", "score_source", "final_mips_score"),
    "service_feed": (
        *(
            "event_id bigint",
            "service_at timestamp",
            "submitted_at timestamp",
            "beneficiary_id bigint",
        ),
        *(
            "npi",
            "group_practice_pac_id",
            "state",
            "zip_code",
            "place_of_service",
            "hcpcs_code",
        ),
        *("hcpcs_drug_indicator", "billed_units double"),
    ),
    "provider_updates": (
        *VERSION_COLUMNS,
        "change_type",
        *LOCATION_KEY,
        *TRACKED_ATTRIBUTES,
    ),
    "utilization_updates": (
        *VERSION_COLUMNS,
        "change_type",
        *BILLING_LINE_KEY,
        *SERVICE_LABEL_COLUMNS,
        *SERVICE_COUNT_COLUMNS,
    ),
    "quality_updates": (*VERSION_COLUMNS, "npi", "final_mips_score"),
    "extract_lines": ("file_name", "line_no bigint", "line_text"),
}

EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "NaN",
    "Nan",
    "none",
    "é",
    "😀",
    "￮",
    'say "a", b',
    "two\nlines",
    "9",
    "10",
]
EDGE_CASE_NUMBERS = [
    *(
        "1",
        "2",
        "3",
        "7",
        "40",
        "1.5",
        "0.1",
        "2.7",
        "0.2",
        "0",
        "-3",
        " 4 ",
        "+2",
        "5.",
        ".5",
        "1.2E1",
        "25e-1",
    ),
    *(
        "0.0000005",
        "0.0000004",
        "1,234",
        "NaN",
        "Infinity",
        "N/A",
        "*",
        "",
        "1e22",
        "\t6",
        "6\n",
        "٣",
        None,
    ),
]
EDGE_CASE_INTEGERS = [
    "1998",
    "1998.0",
    " 2005 ",
    "00100",
    "100",
    "-7",
    "12.7",
    "1e3",
    "3000000000",
    "unknown",
    "",
    None,
]
EDGE_CASE_VALUES = {
    "npi": [
        *(f"100000000{n}" for n in range(10)),
        "1000000010",
        " 1000000001",
        "01000000001",
        "1X",
        "NaN",
        "",
        None,
    ],
    "group_practice_pac_id": [
        "0000004170",
        "0000004170",
        "4170",
        "20",
        "21",
        "22",
        "P",
        "",
        None,
    ],
    "line_1_street_address": [
        "1 A STREET",
        "1 a  st.",
        "1 A STRET",
        "2 B AVENUE",
        "2 B AVE,",
        " ",
        ".",
        "",
        None,
    ],
    "city": ["TOWN", "TOWN", "TOWN", None],
    "state": ["XA", "XA", "XB", "xa", "01", "a/b=c", " ", "", None],
    "zip_code": ["004170001", "004170002", "00417", "417", "", None],
    "phone_number": ["555", "556", "", None, None],
    "graduation_year": EDGE_CASE_INTEGERS,
    "number_of_group_practice_members": EDGE_CASE_INTEGERS,
    "primary_specialty": ["ANY", "ANY", "ANY", "ANY", "", None],
    "place_of_service": ["O", "F", "", None],
    "hcpcs_code": [
        "99213",
        "99213",
        "00100",
        "100",
        "J1100",
        "0001F",
        "none",
        "NaN",
        "",
        None,
    ],
    "hcpcs_description": ["visit", "visit", "none", "", None],
    "hcpcs_drug_indicator": ["N", "N", "N", "Y", "y", "", None],
    "number_of_services": EDGE_CASE_NUMBERS,
    "number_of_medicare_beneficiaries": EDGE_CASE_NUMBERS,
    "final_mips_score": EDGE_CASE_NUMBERS,
    "change_type": ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", None],
    "beneficiary_id": [1, 2, 3, None],
    "billed_units": [1.0, 1.0, 2.25, 0.0, -1.0, float("nan"), float("inf"), None],
    **{
        f"hospital_affiliation_ccn_{slot}": [
            "010001",
            "10001",
            "02001F",
            "",
            None,
            None,
        ]
        for slot in range(1, 6)
    },
}
EDGE_CASE_VALUES["national_provider_identifier"] = [
    *EDGE_CASE_VALUES["npi"],
    "1999999999",
    "1000000002 ",
]


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after 2018-01-01 00:00 UTC."""
    return datetime(2018, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def make_arrow_table(
    columns: str | Sequence[str], rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. Declare columns as ``name type``, or ``name`` for strings."""
    column_specs = [
        column.partition(" ")
        for column in (columns.split(", ") if isinstance(columns, str) else columns)
    ]
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype or "string"]) for name, _, dtype in column_specs]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession,
    columns: str | Sequence[str],
    rows: Iterable[Sequence | Mapping],
) -> DataFrame:
    """Build a DataFrame from the columns and rows accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(directory: Path, rows: Mapping[str, Sequence]) -> str:
    """Write every table in ``SOURCE_SCHEMAS`` as Parquet; tables missing from ``rows`` are written empty."""
    for name, columns in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_source_csv(
    path: Path, columns: Sequence[str], rows: Iterable[Mapping]
) -> str:
    """Write rows to a CSV file with title-cased, space-separated column names in the header."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(name.replace("_", " ").title() for name in columns)
        writer.writerows([row.get(name) for name in columns] for row in rows)
    return str(path)


class SourceCsvPaths(NamedTuple):
    """Paths of the three annual source CSV files."""

    providers: str
    utilization: str
    quality: str


def write_sample_csvs(directory: Path) -> SourceCsvPaths:
    """Write sample source CSVs for four clinicians.

    NPI 1 has two practices, 2 is a solo clinician with two ZIP+4 codes, 3 has no billing lines,
    and 9 is missing from the provider directory.
    """
    location_columns = (
        "npi",
        "group_practice_pac_id",
        "line_1_street_address",
        "zip_code",
    )
    locations = [
        ("1", "10", "1 A ST", "005010001", None, "555"),
        ("1", "10", "1 A ST", "005010001", "STE 2", None),
        ("1", "20", "2 B ST", "005020001", None, "556"),
        ("2", None, "3 C ST", "005030001", None, None),
        ("2", None, "3 C ST", "005030002", None, None),
        ("3", "10", "1 A ST", "005010001", None, "555"),
    ]
    billing_lines = [
        ("1", "F", "99213", "visit", "N", "1.5"),
        ("1", "O", "99213", "visit", "N", "1.5"),
        ("1", "O", "J1100", "injection", "Y", "1.2"),
        ("2", "O", "00100", "anesthesia", "N", "2"),
        ("2", "O", "99213", "visit", "N", "0"),
        ("9", "O", "99213", "visit", "N", "7"),
    ]
    scores = [
        ("1", "group", "9"),
        ("1", "group", "10"),
        ("1", "group", "10"),
        ("3", "own", "N/A"),
    ]

    def write_csv(source: str, column_names: Sequence[str], rows: list[tuple]) -> str:
        return write_source_csv(
            directory / f"{source}.csv",
            SOURCE_SCHEMAS[source],
            [dict(zip(column_names, row)) for row in rows],
        )

    return SourceCsvPaths(
        write_csv(
            "providers_raw",
            (*location_columns, "line_2_street_address", "phone_number"),
            locations,
        ),
        write_csv("utilization_raw", SOURCE_SCHEMAS["utilization_raw"], billing_lines),
        write_csv("quality_raw", SOURCE_SCHEMAS["quality_raw"], scores),
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every table in ``SOURCE_SCHEMAS``; low cardinality forces duplicate keys and timestamp ties."""
    rng = random.Random(seed)

    def generate_rows(source: str, n: int) -> list[dict]:
        column_names = [column.split()[0] for column in SOURCE_SCHEMAS[source]]
        return [
            {
                name: rng.choice(EDGE_CASE_VALUES.get(name, EDGE_CASE_STRINGS))
                for name in column_names
            }
            for _ in range(n)
        ]

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(with_duplicates, len(with_duplicates))

    def generate_change_log(
        source: str, n: int, target_rows: list[dict], key_columns: Sequence[str]
    ) -> list[dict]:
        changes = generate_rows(source, n)
        for update_id, change in enumerate(changes):
            change.update(update_id=update_id, changed_at=at(60 * rng.randrange(8)))
            if update_id % 4:
                target = rng.choice(target_rows)
                change.update({name: target[name] for name in key_columns})
        return shuffle_with_duplicates(changes)

    providers = generate_rows("providers_raw", 60)
    providers += [
        {**rng.choice(providers), rng.choice(RAW_DIRECTORY_COLUMNS): text}
        for text in EDGE_CASE_STRINGS * 3
    ]
    billing_lines = generate_rows("utilization_raw", 260)
    billing_targets = [
        {**line, "npi": line["national_provider_identifier"]}
        for line in billing_lines[:12]
    ]
    events = generate_rows("service_feed", 400)
    for event_id, event in enumerate(events):
        service_at = at(
            rng.choice([-1440, 0, 0, 0])
            + 30 * rng.randrange(14)
            + rng.choice([0, 0, 0.001])
        )
        delay = timedelta(
            hours=rng.choice([-1, 1, 168, 168, 900]), microseconds=rng.randrange(2)
        )
        event.update(
            event_id=event_id,
            service_at=service_at if event_id % 17 else None,
            submitted_at=service_at + delay,
        )
    provider_changes = generate_change_log(
        "provider_updates", 90, providers[:8], LOCATION_KEY
    )
    for change in provider_changes:
        if change["update_id"] % 3:
            change.update(dict.fromkeys(TRACKED_ATTRIBUTES))
    return {
        "providers_raw": shuffle_with_duplicates(providers),
        "utilization_raw": shuffle_with_duplicates(billing_lines),
        "quality_raw": shuffle_with_duplicates(generate_rows("quality_raw", 24)),
        "service_feed": shuffle_with_duplicates(events),
        "provider_updates": provider_changes,
        "utilization_updates": generate_change_log(
            "utilization_updates", 50, billing_targets, BILLING_LINE_KEY
        ),
        "quality_updates": generate_change_log(
            "quality_updates", 60, providers[:6], ["npi"]
        ),
        "extract_lines": _generate_edge_case_lines(rng),
    }


def _generate_edge_case_lines(rng: random.Random) -> list[tuple]:
    def to_csv_line(fields: Iterable) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    headers = {
        "other_1.csv": "a,b",
        "quality": "NPI,Final MIPS Score",
        "_1.csv": "a",
        "quality_9.csv": '""',
    }
    for dataset, column_names in REQUIRED_COLUMNS.items():
        header_fields = [name.replace("_", " ").upper() for name in column_names]
        variants = [
            to_csv_line(header_fields),
            to_csv_line(
                rng.sample(
                    [*header_fields, "Batch No.", " Remark (État)", ""],
                    len(header_fields) + 3,
                )
            ),
            to_csv_line(["National Provider Identifier", *header_fields[1:]]),
            to_csv_line([*header_fields, "National_Provider Identifier"]),
            to_csv_line([" NPI", *header_fields[2:]]),
            *(None, "", '"NPI,x'),
        ]
        headers.update(
            {f"{dataset}_{index}.csv": header for index, header in enumerate(variants)}
        )

    lines = [
        ("utilization_headless.csv", 2, "a,b"),
        ("quality_bare.csv", 1, "npi,final_mips_score"),
    ]
    for file_name, header in headers.items():
        n_fields = (header or "").count(",") + 1
        parseable_lines = [
            to_csv_line(rng.choices(EDGE_CASE_STRINGS, k=n))
            for n in (n_fields, n_fields, n_fields, n_fields + 1, max(n_fields - 1, 1))
        ]
        malformed_lines = [
            None,
            "",
            " ",
            header,
            '"open,1',
            'in"side,1',
            '"a"b,1',
            "," * (n_fields - 1),
        ]
        lines += [
            (file_name, line_no, text)
            for line_no, text in enumerate(
                [header, *parseable_lines, parseable_lines[0], *malformed_lines],
                start=1,
            )
        ]
    return lines
