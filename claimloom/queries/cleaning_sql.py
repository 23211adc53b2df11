"""DuckDB SQL for the cleaned sources, plus fragments shared with other queries."""

from claimloom.schemas import LOCATION_ATTRIBUTES

LOCATION_KEY_SQL = (
    "npi, group_practice_pac_id, line_1_street_address, city, state, zip_code"
)
VALID_CHANGE_PREDICATE = "npi IS NOT NULL AND change_type IN ('upsert', 'delete')"


def number(expr: str) -> str:
    """Return SQL that parses a numeric string as a decimal, or null if it is invalid."""
    pattern = " *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DECIMAL(28, 6)) END"


def to_integer_sql(expr: str, dtype: str = "BIGINT") -> str:
    """Return SQL that parses the integer part of a decimal string, or null if it is invalid."""
    return f"TRY_CAST(regexp_extract({expr}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS {dtype})"


def empty_to_null_sql(relation: str) -> str:
    """Return SQL that replaces empty strings with null in a relation of string columns."""
    return rf"""(SELECT nullif(COLUMNS(*), '') AS "\0" FROM {relation})"""


def clean_providers_sql(directory: str) -> str:
    """Return SQL that deduplicates the ``directory`` relation to one row per location."""
    max_exprs = ", ".join(
        f"max({column}) AS {column}" for column in LOCATION_ATTRIBUTES
    )
    return f"SELECT {LOCATION_KEY_SQL}, {max_exprs} FROM {directory} GROUP BY ALL"


def clean_utilization_sql(billing_lines: str) -> str:
    """Return SQL that aggregates the ``billing_lines`` relation to one row per clinician and HCPCS code."""
    return f"""
    SELECT npi, hcpcs_code,
           max(hcpcs_description) AS hcpcs_description,
           max(hcpcs_drug_indicator) AS hcpcs_drug_indicator,
           sum({number("number_of_services")})::VARCHAR::DOUBLE AS number_of_services,
           sum({number("number_of_medicare_beneficiaries")})::VARCHAR::DOUBLE AS number_of_medicare_beneficiaries
    FROM {billing_lines} GROUP BY npi, hcpcs_code
    """


def clean_quality_sql(quality_records: str) -> str:
    """Return SQL that selects the highest score per clinician from the ``quality_records`` relation."""
    max_score_expr = f"max({number('final_mips_score')})::VARCHAR::DOUBLE"
    return f"SELECT npi, {max_score_expr} AS final_mips_score FROM {quality_records} GROUP BY npi"


def apply_change_log_sql(
    base_query: str, change_log: str, key_columns: str, value_columns: str
) -> str:
    """Return SQL that applies the upserts and deletes in ``change_log`` to the result of ``base_query``."""
    return f"""
    SELECT {key_columns}, {value_columns}, update_id
    FROM (FROM ({base_query}) UNION ALL BY NAME SELECT DISTINCT * FROM {change_log} WHERE {VALID_CHANGE_PREDICATE})
    QUALIFY rank() OVER (PARTITION BY {key_columns} ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
        AND change_type IS DISTINCT FROM 'delete'
    """


BILLING_LINES = (
    "SELECT * RENAME (national_provider_identifier AS npi) FROM utilization_raw"
)

CLEAN_PROVIDERS = clean_providers_sql("providers_raw")

CLEAN_UTILIZATION = clean_utilization_sql(f"({BILLING_LINES})")

PROVIDERS_FROM_CSV = clean_providers_sql(empty_to_null_sql("providers_raw"))

UTILIZATION_FROM_CSV = clean_utilization_sql(empty_to_null_sql(f"({BILLING_LINES})"))

CLEAN_QUALITY = clean_quality_sql("quality_raw")

RESTATED_BILLING_LINES = apply_change_log_sql(
    BILLING_LINES,
    "utilization_updates",
    "npi, place_of_service, hcpcs_code",
    "hcpcs_description, hcpcs_drug_indicator, number_of_services, number_of_medicare_beneficiaries",
)

BEST_QUALITY_RECORDS = f"""
SELECT npi, score_source, score::VARCHAR::DOUBLE AS final_mips_score
FROM (SELECT npi, score_source, {number("final_mips_score")} AS score FROM quality_raw)
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY score DESC NULLS LAST, score_source DESC NULLS LAST) = 1
"""

BILLED_SERVICES = f"""
SELECT npi, hcpcs_code, ceil(number_of_services)::BIGINT AS volume
FROM ({CLEAN_UTILIZATION}) WHERE number_of_services > 0
"""

CLINICIAN_VOLUMES = (
    f"SELECT npi, sum(volume)::BIGINT AS volume FROM ({BILLED_SERVICES}) GROUP BY npi"
)

CLINICIAN_SPECIALTIES = """
SELECT npi, max(primary_specialty) AS primary_specialty
FROM providers_raw WHERE npi IS NOT NULL AND primary_specialty IS NOT NULL GROUP BY npi
"""
