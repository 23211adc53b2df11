"""DuckDB SQL for events, the procedure summary and its output tables."""

from claimloom.queries.cleaning_sql import (
    BILLING_LINES,
    CLEAN_PROVIDERS,
    CLEAN_QUALITY,
    CLEAN_UTILIZATION,
    PROVIDERS_FROM_CSV,
    RESTATED_BILLING_LINES,
    UTILIZATION_FROM_CSV,
    clean_utilization_sql,
    to_integer_sql,
    number,
)
from claimloom.schemas import (
    CLINICIAN_COLUMNS,
    INTEGER_ID_TYPES,
    PRACTICE_COLUMNS,
    SUMMARY_KEY,
)


def attach_services(providers_sql: str, utilization_sql: str) -> str:
    """Return SQL that left joins cleaned providers to cleaned utilization and fills null service columns."""
    return f"""
    SELECT p.*,
           coalesce(hcpcs_code, 'none') AS hcpcs_code,
           coalesce(hcpcs_description, 'none') AS hcpcs_description,
           coalesce(hcpcs_drug_indicator, 'none') AS hcpcs_drug_indicator,
           coalesce(number_of_services, 0) AS number_of_services,
           coalesce(number_of_medicare_beneficiaries, 0) AS number_of_medicare_beneficiaries
    FROM ({providers_sql}) p LEFT JOIN ({utilization_sql}) u ON p.npi = u.npi
    """


def weighted_summary_sql(joined_sql: str) -> str:
    """Return SQL that aggregates joined locations and services into the summary, keeping identifiers as strings."""
    return f"""
    SELECT {", ".join(SUMMARY_KEY)}, sum(ceil(number_of_services)::BIGINT)::BIGINT AS number_procedures
    FROM (
        SELECT * REPLACE (
                   {to_integer_sql("graduation_year", "INTEGER")} AS graduation_year,
                   {to_integer_sql("number_of_group_practice_members", "INTEGER")} AS number_of_group_practice_members,
                   left(zip_code, 5) AS zip_code),
               organization_legal_name AS private_practice_name
        FROM ({joined_sql}) WHERE number_of_services > 0)
    GROUP BY ALL
    """


def integer_summary(summary_sql: str) -> str:
    """Return SQL that casts a summary's identifiers to integers and re-aggregates it."""
    id_casts = ", ".join(
        f"{to_integer_sql(name)} AS {name}" for name in INTEGER_ID_TYPES
    )
    return f"""
    SELECT {", ".join(SUMMARY_KEY)}, sum(number_procedures)::BIGINT AS number_procedures
    FROM (SELECT * REPLACE ({id_casts}) FROM ({summary_sql})) GROUP BY ALL
    """


def scored_summary_sql(summary_sql: str, quality_sql: str) -> str:
    """Return SQL that left joins a summary to the cleaned quality scores."""
    return f"""
    SELECT s.* EXCLUDE (number_procedures), final_mips_score, number_procedures
    FROM ({summary_sql}) s LEFT JOIN ({quality_sql}) q ON s.npi = q.npi
    """


ATTACH_SERVICES = attach_services(CLEAN_PROVIDERS, CLEAN_UTILIZATION)

EXPAND_SERVICES_SERIAL = f"""
SELECT npi, hcpcs_code, number_of_services, unnest(range(ceil(number_of_services)::BIGINT)) AS serial_no
FROM ({CLEAN_UTILIZATION}) WHERE number_of_services > 0
"""

ENRICH_EVENTS_WITH_QUALITY = f"""
SELECT event_id, npi, state, hcpcs_code, final_mips_score FROM service_feed LEFT JOIN ({CLEAN_QUALITY}) USING (npi)
"""

SUMMARY_WEIGHTED = weighted_summary_sql(ATTACH_SERVICES)

SUMMARY_WITH_QUALITY = scored_summary_sql(SUMMARY_WEIGHTED, CLEAN_QUALITY)

JOINED_FROM_CSV = attach_services(PROVIDERS_FROM_CSV, UTILIZATION_FROM_CSV)

INTEGER_SUMMARY = PUBLISH_SUMMARY_DATABASE = integer_summary(
    weighted_summary_sql(JOINED_FROM_CSV)
)

REBUILT_SUMMARY = SYNC_SUMMARY_DATABASE = weighted_summary_sql(
    attach_services(
        CLEAN_PROVIDERS, clean_utilization_sql(f"({RESTATED_BILLING_LINES})")
    )
)

SUMMARY_PARTITIONED_BY_STATE = f"""
SELECT nullif(state, '') AS state, zip_code,
       count(*) AS n_rows,
       count(DISTINCT group_practice_pac_id) AS n_practices,
       sum(number_procedures)::BIGINT AS number_procedures
FROM ({SUMMARY_WEIGHTED}) GROUP BY 1, 2
"""

SUMMARY_STAR_SCHEMA = f"""
WITH summary AS ({SUMMARY_WEIGHTED})
SELECT 'clinician' AS table_name, count(*) AS n_rows, count(DISTINCT npi) AS n_ids, NULL::BIGINT AS number_procedures
FROM (SELECT DISTINCT {", ".join(CLINICIAN_COLUMNS)} FROM summary)
UNION ALL
SELECT 'practice', count(*), count(DISTINCT group_practice_pac_id), NULL
FROM (SELECT DISTINCT {", ".join(PRACTICE_COLUMNS)} FROM summary)
UNION ALL
SELECT 'procedure', count(*), count(DISTINCT hcpcs_code), NULL
FROM (SELECT DISTINCT hcpcs_code, hcpcs_description, hcpcs_drug_indicator FROM summary)
UNION ALL
SELECT unnest(['fact', 'rejoined']), count(*), NULL, coalesce(sum(number_procedures), 0)::BIGINT FROM summary
"""

SQL_OVER_VIEWS = f"""
SELECT hcpcs_code, place_of_service,
       count(*) AS n_lines,
       count(DISTINCT npi) AS n_clinicians,
       sum({number("number_of_services")})::VARCHAR::DOUBLE AS number_of_services
FROM ({BILLING_LINES}) WHERE npi IN (SELECT npi FROM providers_raw) GROUP BY 1, 2
"""
