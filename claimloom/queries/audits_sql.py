"""DuckDB SQL for the data quality queries."""

from itertools import combinations

from claimloom.queries.cleaning_sql import (
    BILLING_LINES,
    CLEAN_PROVIDERS,
    CLEAN_QUALITY,
    CLEAN_UTILIZATION,
    CLINICIAN_VOLUMES,
    LOCATION_KEY_SQL,
    to_integer_sql,
    number,
)
from claimloom.queries.summary_sql import ATTACH_SERVICES, INTEGER_SUMMARY
from claimloom.schemas import HOSPITAL_CCN_COLUMNS, LOCATION_KEY, RAW_DIRECTORY_COLUMNS

_union_all = " UNION ALL ".join
_DOCUMENTED_KEY = "npi, group_practice_pac_id, line_1_street_address, line_2_street_address, phone_number, city, state, zip_code"
_STATISTICS = {
    "count": "count({0})",
    "min": "min({0})",
    "max": "max({0})",
    "count_distinct": "count(DISTINCT {0})",
    "missing_cnt": "count(*) FILTER ({0} IS NULL OR {0}::VARCHAR = if(typeof({0}) = 'DOUBLE', 'nan', 'NaN'))",
}
_missing_count_sql = _STATISTICS["missing_cnt"].format


def _key_check_sql(check_name: str, table: str, key: str) -> str:
    return f"""
    SELECT '{check_name}' AS check_name,
           coalesce(sum(n), 0)::BIGINT AS total_rows,
           count(*) AS distinct_keys,
           coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS nonunique_rows,
           if(total_rows = 0, 0, (2000 * nonunique_rows + total_rows) // (2 * total_rows)) / 10 AS pct_nonunique,
           distinct_keys = total_rows AS is_unique
    FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY ALL)
    """


SOURCE_CHECKS_JOB = _union_all(
    [
        _key_check_sql("providers_location", "providers_raw", LOCATION_KEY_SQL),
        _key_check_sql("providers_documented", "providers_raw", _DOCUMENTED_KEY),
        _key_check_sql("providers_cleaned", f"({CLEAN_PROVIDERS})", LOCATION_KEY_SQL),
        _key_check_sql("utilization_code", f"({BILLING_LINES})", "npi, hcpcs_code"),
        _key_check_sql(
            "utilization_documented",
            f"({BILLING_LINES})",
            "npi, hcpcs_code, place_of_service",
        ),
        _key_check_sql("quality_npi", "quality_raw", "npi"),
    ]
)

WHOLE_ROW_DUPLICATES = _union_all(
    f"""SELECT * RENAME (check_name AS table_name, distinct_keys AS distinct_rows, is_unique AS key_possible)
        FROM ({_key_check_sql(table, table, "*")})"""
    for table in ("providers_raw", "utilization_raw", "quality_raw", "service_feed")
)

DUPLICATE_KEYS = f"SELECT {_DOCUMENTED_KEY}, count(*) AS n_rows FROM providers_raw GROUP BY ALL HAVING n_rows > 1"

TOP_DUPLICATES = f"""
SELECT (row_number() OVER (ORDER BY n_rows DESC, {", ".join(f"{key} NULLS FIRST" for key in LOCATION_KEY)}))::INTEGER
       AS rank, *
FROM (SELECT {LOCATION_KEY_SQL}, count(*) AS n_rows FROM providers_raw GROUP BY ALL HAVING n_rows > 1)
QUALIFY rank <= 20
"""

DUPLICATE_CAUSES = f"""
WITH cells AS (
    FROM providers_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ({LOCATION_KEY_SQL}))))),
verdicts AS (
    SELECT {LOCATION_KEY_SQL}, column_name,
           count(DISTINCT value) = 1 AND count(value) < count(*) AS is_gap, count(DISTINCT value) > 1 AS is_conflict
    FROM cells GROUP BY ALL),
causes AS (
    SELECT *, count(*) OVER (PARTITION BY {LOCATION_KEY_SQL}) AS n_causes FROM verdicts WHERE is_gap OR is_conflict)
SELECT column_name,
       count(*) FILTER (is_gap) AS n_gap_keys,
       count(*) FILTER (is_conflict) AS n_conflict_keys,
       count(*) FILTER (n_causes = 1) AS n_sole_cause_keys
FROM (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE ({LOCATION_KEY_SQL}) FROM providers_raw))
LEFT JOIN causes USING (column_name) GROUP BY column_name
"""

SUMMARY_KEY_CHECK = f"""
SELECT npi, group_practice_pac_id, hcpcs_code,
       count(*) AS n_rows,
       count(DISTINCT [line_1_street_address, city, state, zip_code]) AS n_addresses,
       count(DISTINCT hcpcs_description) AS n_descriptions,
       sum(number_procedures)::BIGINT AS number_procedures
FROM ({INTEGER_SUMMARY}) GROUP BY ALL HAVING n_rows > 1
"""

_DESCRIPTIVE_COLUMNS = (
    *("hcpcs_code", "hcpcs_description", "hcpcs_drug_indicator"),
    *("national_provider_identifier", "place_of_service"),
)
_CANDIDATE_KEYS = _union_all(
    f"""SELECT {list(key)} AS names, count(*) AS distinct_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
        FROM (SELECT count(*) AS n FROM utilization_raw GROUP BY {", ".join(key)})"""
    for size in (1, 2, 3)
    for key in combinations(_DESCRIPTIVE_COLUMNS, size)
)
DISCOVER_KEYS = f"""
WITH candidates AS ({_CANDIDATE_KEYS})
SELECT array_to_string(names, ',') AS key_columns, len(names)::INTEGER AS n_columns, distinct_keys, surplus_rows,
       surplus_rows = 0 AS is_unique,
       surplus_rows = 0 AND NOT EXISTS (
           FROM candidates part
           WHERE part.surplus_rows = 0 AND part.names <> whole.names AND list_has_all(whole.names, part.names)
       ) AS is_minimal
FROM candidates whole
"""

DEPENDENCY_CHECK = _union_all(
    f"""SELECT '{key}' AS determinant, '{dependent}' AS dependent, count(*) AS n_keys,
               count(*) FILTER (n_values > 1) AS n_violating_keys, coalesce(sum(minority), 0)::BIGINT AS n_minority_rows
        FROM (SELECT count(*) AS n_values, sum(n) - max(n) AS minority
              FROM (SELECT {key}, {dependent}, count(*) AS n FROM {table}
                    WHERE {key} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY ALL)
              GROUP BY {key})"""
    for table, key, dependent in [
        ("providers_raw", "npi", "medical_school_name"),
        ("providers_raw", "npi", "graduation_year"),
        ("providers_raw", "npi", "primary_specialty"),
        ("providers_raw", "group_practice_pac_id", "organization_legal_name"),
        ("providers_raw", "group_practice_pac_id", "number_of_group_practice_members"),
        ("providers_raw", "hospital_affiliation_ccn_1", "hospital_affiliation_lbn_1"),
        ("utilization_raw", "hcpcs_code", "hcpcs_description"),
        ("utilization_raw", "hcpcs_code", "hcpcs_drug_indicator"),
    ]
)

_NON_TIMESTAMP_FEED_COLUMNS = (
    *(
        "event_id",
        "beneficiary_id",
        "npi",
        "group_practice_pac_id",
        "state",
        "zip_code",
    ),
    *("place_of_service", "hcpcs_code", "hcpcs_drug_indicator", "billed_units"),
)
MISSING_COUNTS = f"""
SELECT {", ".join(f"{_missing_count_sql(name)} AS {name}" for name in _NON_TIMESTAMP_FEED_COLUMNS)} FROM service_feed
"""

_MISSING_PER_COLUMN = _union_all(
    f"SELECT '{name}' AS column_name, {_missing_count_sql(name)} AS n_missing, count(*) AS n_rows FROM providers_raw"
    for name in RAW_DIRECTORY_COLUMNS
)
MISSING_RANKED = f"""
SELECT column_name, n_missing, if(n_rows = 0, 0, 100 * n_missing / n_rows) AS pct_missing,
       (row_number() OVER (ORDER BY n_missing DESC, column_name))::INTEGER AS rank
FROM ({_MISSING_PER_COLUMN})
"""


def _profile_row_sql(statistic: str, table: str, columns: tuple[str, ...]) -> str:
    select_list = ", ".join(
        f"({_STATISTICS[statistic].format(name)})::VARCHAR AS {name}"
        for name in columns
    )
    return f"SELECT '{statistic}' AS summary, {select_list} FROM {table}"


PROFILE_PROVIDERS = _union_all(
    _profile_row_sql(name, "providers_raw", RAW_DIRECTORY_COLUMNS)
    for name in _STATISTICS
)

_FEED_PROFILE_ROWS = _union_all(
    _profile_row_sql(
        statistic,
        "feed",
        ("event_id", "service_at", "beneficiary_id", "npi", "billed_units"),
    )
    for statistic in ("min", "max", "count_distinct", "missing_cnt")
)
PROFILE_FEED = f"""
WITH feed AS (SELECT * REPLACE (make_timestamp(epoch_us(service_at)) AS service_at) FROM service_feed)
SELECT * REPLACE (replace(replace(billed_units, 'nan', 'NaN'), 'inf', 'Infinity') AS billed_units) FROM ({_FEED_PROFILE_ROWS})
"""

PROFILE_JOINED_SERVICES = (
    f"WITH joined AS MATERIALIZED ({ATTACH_SERVICES}) "
    + _union_all(
        _profile_row_sql(
            name,
            "joined",
            (
                "npi",
                "group_practice_pac_id",
                "zip_code",
                "hcpcs_code",
                "hcpcs_drug_indicator",
            ),
        )
        for name in _STATISTICS
    )
)

QUALITY_SCORE_CONFLICTS = f"""
SELECT npi, count(score) AS n_scores, min(score) AS lowest_score, max(score) AS highest_score
FROM (SELECT npi, ({number("final_mips_score")})::VARCHAR::DOUBLE AS score FROM quality_raw WHERE npi IS NOT NULL)
GROUP BY npi HAVING count(DISTINCT score) > 1
"""

PRACTICE_SIZE_CHECK = f"""
SELECT group_practice_pac_id, max({to_integer_sql("number_of_group_practice_members", "INTEGER")}) AS stated_members,
       count(DISTINCT npi) AS listed_members, stated_members - listed_members AS unlisted_members
FROM providers_raw WHERE group_practice_pac_id IS NOT NULL GROUP BY group_practice_pac_id
"""

VALIDATE_UTILIZATION = f"""
SELECT npi, place_of_service, hcpcs_code, hcpcs_drug_indicator, number_of_services,
       concat_ws(',',
           if(regexp_full_match(npi, '[0-9]{{10}}'), NULL, 'bad_npi'),
           if(hcpcs_code <> '', NULL, 'no_code'),
           if(hcpcs_drug_indicator IN ('Y', 'N'), NULL, 'bad_flag'),
           if({number("number_of_services")} > 0, NULL, 'bad_services'),
           if(count(*) OVER (PARTITION BY npi, hcpcs_code, place_of_service) = 1, NULL, 'repeated_key')) AS reasons
FROM ({BILLING_LINES}) QUALIFY reasons <> ''
"""

CAST_LOSS_AUDIT = _union_all(
    f"""SELECT '{name}' AS column_name, count(text) AS n_values, count(text) - count(converted) AS n_lost,
               count(*) FILTER (converted::VARCHAR <> text) AS n_changed,
               count(DISTINCT text) AS distinct_before, count(DISTINCT converted) AS distinct_after
        FROM (SELECT {name} AS text, {to_integer_sql(name, dtype)} AS converted FROM {table})"""
    for table, name, dtype in [
        ("utilization_raw", "hcpcs_code", "BIGINT"),
        *[
            ("providers_raw", name, "BIGINT")
            for name in ("npi", "group_practice_pac_id", *HOSPITAL_CCN_COLUMNS)
        ],
        ("providers_raw", "graduation_year", "INTEGER"),
        ("providers_raw", "number_of_group_practice_members", "INTEGER"),
    ]
)

JOIN_AUDIT = _union_all(
    f"""SELECT '{name}' AS join_name, status, count(npi) AS n_keys,
               coalesce(sum(n_left), 0)::BIGINT AS left_rows, coalesce(sum(n_right), 0)::BIGINT AS right_rows,
               coalesce(sum(n_left * coalesce(n_right, 1)), 0)::BIGINT AS joined_rows
        FROM (SELECT unnest(['both', 'left_only', 'right_only', 'null_key']) AS status)
        LEFT JOIN (
            SELECT *, CASE WHEN npi IS NULL THEN 'null_key' WHEN n_right IS NULL THEN 'left_only'
                           WHEN n_left IS NULL THEN 'right_only' ELSE 'both' END AS status
            FROM (SELECT npi, count(*) AS n_left FROM ({CLEAN_PROVIDERS}) GROUP BY npi)
            FULL JOIN (SELECT npi, count(*) AS n_right FROM ({right_sql}) GROUP BY npi) USING (npi)) USING (status)
        GROUP BY status"""
    for name, right_sql in [("services", CLEAN_UTILIZATION), ("quality", CLEAN_QUALITY)]
)

ORPHAN_SERVICES = f"""
SELECT npi, count(*) AS n_codes,
       coalesce(sum(ceil(number_of_services)) FILTER (number_of_services > 0), 0)::BIGINT AS lost_events,
       EXISTS (FROM providers_raw p WHERE trim(p.npi, ' ') = trim(u.npi, ' ')) AS matches_when_trimmed
FROM ({CLEAN_UTILIZATION}) u WHERE NOT EXISTS (FROM providers_raw p WHERE p.npi = u.npi) GROUP BY u.npi
"""

VOLUME_RECONCILIATION = f"""
SELECT coalesce(listed, 0) AS n_locations, count(*) AS n_clinicians, sum(volume)::BIGINT AS billed_volume,
       sum(volume * coalesce(listed, 0))::BIGINT AS reported_volume, reported_volume - billed_volume AS difference
FROM ({CLINICIAN_VOLUMES}) LEFT JOIN (SELECT npi, count(*) AS listed FROM ({CLEAN_PROVIDERS}) GROUP BY npi) USING (npi)
GROUP BY 1
"""
