"""DuckDB SQL for the event feed and the change logs."""

from claimloom.queries.cleaning_sql import (
    BILLING_LINES,
    CLEAN_PROVIDERS,
    CLEAN_QUALITY,
    CLEAN_UTILIZATION,
    LOCATION_KEY_SQL,
    RESTATED_BILLING_LINES,
    VALID_CHANGE_PREDICATE,
    clean_providers_sql,
    clean_quality_sql,
    clean_utilization_sql,
    apply_change_log_sql,
    number,
)
from claimloom.queries.dashboard_sql import DASHBOARD_EXTRACT_SELECT
from claimloom.queries.extracts_sql import valid_records_sql
from claimloom.queries.summary_sql import (
    REBUILT_SUMMARY,
    SUMMARY_WEIGHTED,
    attach_services,
    scored_summary_sql,
    weighted_summary_sql,
)

_TRACKED_COLUMNS = (
    "organization_legal_name, line_2_street_address, phone_number, primary_specialty"
)

DEDUPLICATED_EVENTS = "SELECT DISTINCT * FROM service_feed"

SCORE_UPDATES = f"""
SELECT * FROM (
    SELECT npi, ({number("final_mips_score")})::VARCHAR::DOUBLE AS final_mips_score, changed_at, update_id
    FROM quality_updates)
WHERE npi IS NOT NULL AND final_mips_score IS NOT NULL
"""

FEED_TO_UTILIZATION = f"""
SELECT npi, hcpcs_code, place_of_service,
       max(hcpcs_drug_indicator) AS hcpcs_drug_indicator,
       count(*) AS n_events,
       sum(billed_units) FILTER (isfinite(billed_units)) AS number_of_services,
       count(DISTINCT beneficiary_id) AS number_of_medicare_beneficiaries
FROM ({DEDUPLICATED_EVENTS}) GROUP BY ALL
"""

EVENTS_WITH_SCORE_AS_OF = f"""
SELECT event_id, e.npi, service_at, coalesce(u.final_mips_score, q.final_mips_score) AS final_mips_score, update_id
FROM ({DEDUPLICATED_EVENTS}) e
LEFT JOIN ({SCORE_UPDATES}) u ON e.npi = u.npi AND changed_at <= service_at
LEFT JOIN ({CLEAN_QUALITY}) q ON e.npi = q.npi
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

PATIENT_FLOWS = """
WITH contacts AS (
    SELECT DISTINCT beneficiary_id, npi, floor(epoch(service_at) / 86400) AS day FROM service_feed
    WHERE beneficiary_id IS NOT NULL AND npi IS NOT NULL AND service_at IS NOT NULL)
SELECT earlier.npi AS from_npi, later.npi AS to_npi,
       count(DISTINCT (beneficiary_id, later.day)) AS n_contacts, count(DISTINCT beneficiary_id) AS n_patients,
       100 * n_patients / any_value(n_seen) AS pct_patients
FROM contacts earlier JOIN contacts later USING (beneficiary_id)
JOIN (SELECT npi, count(DISTINCT beneficiary_id) AS n_seen FROM contacts GROUP BY npi) seen ON seen.npi = earlier.npi
WHERE earlier.npi <> later.npi AND later.day - earlier.day BETWEEN 1 AND 30 GROUP BY 1, 2
"""

UPSERT_DIRECTORY = apply_change_log_sql(
    CLEAN_PROVIDERS, "provider_updates", LOCATION_KEY_SQL, _TRACKED_COLUMNS
)

DIRECTORY_HISTORY = f"""
WITH states AS (
    SELECT {LOCATION_KEY_SQL}, changed_at, {_TRACKED_COLUMNS}, if(change_type = 'delete', NULL, [{_TRACKED_COLUMNS}]) AS listing
    FROM (FROM ({CLEAN_PROVIDERS}) UNION ALL BY NAME FROM provider_updates WHERE {VALID_CHANGE_PREDICATE})
    QUALIFY row_number() OVER (PARTITION BY {LOCATION_KEY_SQL}, changed_at ORDER BY update_id DESC) = 1),
turns AS (
    FROM states
    QUALIFY listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY {LOCATION_KEY_SQL} ORDER BY changed_at NULLS FIRST))
SELECT {LOCATION_KEY_SQL}, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY {LOCATION_KEY_SQL} ORDER BY changed_at NULLS FIRST) AS valid_to,
       valid_to IS NULL AS is_current, {_TRACKED_COLUMNS}
FROM turns QUALIFY listing IS NOT NULL
"""

UPSERT_UTILIZATION = RESTATED_BILLING_LINES

INCREMENTAL_SUMMARY_REFRESH = f"""
SELECT npi, group_practice_pac_id, state, zip_code, hcpcs_code,
       sum(if(is_new, 0, number_procedures))::BIGINT AS old_procedures,
       sum(if(is_new, number_procedures, 0))::BIGINT AS new_procedures,
       CASE 0 WHEN old_procedures THEN 'added' WHEN new_procedures THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT false AS is_new, * FROM ({SUMMARY_WEIGHTED}) UNION ALL SELECT true, * FROM ({REBUILT_SUMMARY}))
GROUP BY 1, 2, 3, 4, 5 HAVING old_procedures <> new_procedures
"""

_UPDATED_DIRECTORY = f"""
FROM (SELECT *, to_json([{LOCATION_KEY_SQL}])::VARCHAR AS location FROM ({UPSERT_DIRECTORY}))
LEFT JOIN (SELECT * EXCLUDE ({LOCATION_KEY_SQL}, {_TRACKED_COLUMNS}), to_json([{LOCATION_KEY_SQL}])::VARCHAR AS location
           FROM ({CLEAN_PROVIDERS})) USING (location)
"""

SUMMARY_REFRESH_AFTER_DIRECTORY_CHANGES = weighted_summary_sql(
    attach_services(_UPDATED_DIRECTORY, CLEAN_UTILIZATION)
)

_UPDATED_SUMMARY = weighted_summary_sql(
    attach_services(
        _UPDATED_DIRECTORY, clean_utilization_sql(f"({UPSERT_UTILIZATION})")
    )
)

INCREMENTAL_DASHBOARD_REFRESH = f"""
WITH summary AS MATERIALIZED ({_UPDATED_SUMMARY}), earlier AS MATERIALIZED ({SUMMARY_WEIGHTED}),
changed_pages AS (
    SELECT to_json(unnest([['state', state, NULL, NULL, NULL], ['zip', state, zip_code, NULL, NULL],
                           ['practice', NULL, NULL, group_practice_pac_id, private_practice_name]]))::VARCHAR
    FROM ((FROM summary EXCEPT FROM earlier) UNION ALL (FROM earlier EXCEPT FROM summary)))
SELECT *, to_json([scope, state, zip_code, group_practice_pac_id, private_practice_name])::VARCHAR
              IN (FROM changed_pages) AS summary_changed
FROM ({DASHBOARD_EXTRACT_SELECT})
"""

_DELIVERED_BILLING_LINES = f"""(
FROM ({BILLING_LINES} UNION ALL BY NAME FROM ({valid_records_sql("utilization")}))
QUALIFY rank() OVER (PARTITION BY npi, place_of_service, hcpcs_code
                     ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
)"""

DELIVERY_REFRESH_JOB = scored_summary_sql(
    weighted_summary_sql(
        attach_services(
            clean_providers_sql(
                f"(FROM providers_raw UNION ALL BY NAME FROM ({valid_records_sql('providers')}))"
            ),
            clean_utilization_sql(_DELIVERED_BILLING_LINES),
        )
    ),
    clean_quality_sql(
        f"(FROM quality_raw UNION ALL BY NAME FROM ({valid_records_sql('quality')}))"
    ),
)
