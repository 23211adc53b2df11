"""DuckDB SQL for the dashboard."""

from claimloom.queries.summary_sql import SUMMARY_WEIGHTED

_SUMMARY_CTE = f"WITH summary AS MATERIALIZED ({SUMMARY_WEIGHTED})"
# Maps each scope to its grouping columns and filter predicate.
_SCOPES = {
    "state": ("state", "true"),
    "zip": ("state, zip_code", "true"),
    "practice": (
        "group_practice_pac_id, private_practice_name",
        "group_practice_pac_id IS NOT NULL",
    ),
}
_KIND_PREDICATES = {
    "procedure": "hcpcs_drug_indicator <> 'Y'",
    "drug": "hcpcs_drug_indicator = 'Y'",
}


def _mix_sql(kind: str, group_columns: str, predicate: str) -> str:
    return f"""
    SELECT *, 100 * number_procedures::DOUBLE / sum(number_procedures) OVER (PARTITION BY {group_columns}) AS pct
    FROM (SELECT {group_columns}, hcpcs_code, hcpcs_description, sum(number_procedures)::BIGINT AS number_procedures
          FROM summary WHERE {predicate} AND {_KIND_PREDICATES[kind]} GROUP BY ALL)
    """


def _top_ten_sql(label_column: str, group_columns: str, predicate: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY {group_columns} ORDER BY n_clinicians DESC, {label_column}))::INTEGER AS rank
    FROM (SELECT {group_columns}, {label_column}, count(DISTINCT npi) AS n_clinicians
          FROM summary WHERE {predicate} AND {label_column} IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10
    """


def _panels_sql(group_columns: str, predicate: str) -> str:
    mix_queries = [
        f"""SELECT {group_columns}, '{kind}' AS panel, hcpcs_code, hcpcs_description AS label, number_procedures AS n, pct,
                   NULL::INTEGER AS rank FROM ({_mix_sql(kind, group_columns, predicate)})"""
        for kind in _KIND_PREDICATES
    ]
    ranking_queries = [
        f"SELECT {group_columns}, '{panel}', NULL, {label_column}, n_clinicians, NULL, rank FROM ({_top_ten_sql(label_column, group_columns, predicate)})"
        for panel, label_column in (
            ("specialty", "primary_specialty"),
            ("school", "medical_school_name"),
        )
    ]
    return " UNION ALL ".join([*mix_queries, *ranking_queries])


def _page_sql(column: str, value: str) -> str:
    predicate = f"{column} = '{value}'"
    return f"{_SUMMARY_CTE} SELECT * EXCLUDE ({column}) FROM ({_panels_sql(column, predicate)})"


PROCEDURE_MIX_STATE = _SUMMARY_CTE + _mix_sql("procedure", *_SCOPES["state"])
PROCEDURE_MIX_ZIP = _SUMMARY_CTE + _mix_sql("procedure", *_SCOPES["zip"])
PROCEDURE_MIX_PRACTICE = _SUMMARY_CTE + _mix_sql("procedure", *_SCOPES["practice"])
DRUG_MIX_STATE = _SUMMARY_CTE + _mix_sql("drug", *_SCOPES["state"])
DRUG_MIX_ZIP = _SUMMARY_CTE + _mix_sql("drug", *_SCOPES["zip"])
DRUG_MIX_PRACTICE = _SUMMARY_CTE + _mix_sql("drug", *_SCOPES["practice"])
TOP_SPECIALTIES_STATE = _SUMMARY_CTE + _top_ten_sql(
    "primary_specialty", *_SCOPES["state"]
)
TOP_SPECIALTIES_ZIP = _SUMMARY_CTE + _top_ten_sql("primary_specialty", *_SCOPES["zip"])
TOP_SPECIALTIES_PRACTICE = _SUMMARY_CTE + _top_ten_sql(
    "primary_specialty", *_SCOPES["practice"]
)
TOP_SCHOOLS_STATE = _SUMMARY_CTE + _top_ten_sql(
    "medical_school_name", *_SCOPES["state"]
)
TOP_SCHOOLS_ZIP = _SUMMARY_CTE + _top_ten_sql("medical_school_name", *_SCOPES["zip"])
TOP_SCHOOLS_PRACTICE = _SUMMARY_CTE + _top_ten_sql(
    "medical_school_name", *_SCOPES["practice"]
)

LOOKUP_STATE = _page_sql("state", "XA")
LOOKUP_ZIP = _page_sql("zip_code", "00417")
LOOKUP_PRACTICE = _page_sql("group_practice_pac_id", "0000004170")

LOOKUP_PRACTICE_BY_NAME = f"""
{_SUMMARY_CTE}
FROM (SELECT group_practice_pac_id, max(private_practice_name) AS private_practice_name
      FROM summary WHERE contains(lower(private_practice_name), 'health') GROUP BY ALL)
JOIN ({_panels_sql("group_practice_pac_id", "true")}) USING (group_practice_pac_id)
"""

_ALL_PAGES = " UNION ALL BY NAME ".join(
    f"SELECT '{scope}' AS scope, * FROM ({_panels_sql(*definition)})"
    for scope, definition in _SCOPES.items()
)
# Builds the dashboard extract; expects a relation named ``summary`` to be in scope.
DASHBOARD_EXTRACT_SELECT = f"""
SELECT scope, state, zip_code, group_practice_pac_id, private_practice_name, panel, hcpcs_code, label, n, pct, rank
FROM ({_ALL_PAGES})
"""

DASHBOARD_REFRESH_JOB = _SUMMARY_CTE + DASHBOARD_EXTRACT_SELECT

GEOGRAPHY_ROLLUP = f"""
{_SUMMARY_CTE}
SELECT CASE grouping(state, zip_code, group_practice_pac_id)
           WHEN 7 THEN 'nation' WHEN 3 THEN 'state' WHEN 1 THEN 'zip' ELSE 'practice' END AS level,
       state, zip_code, group_practice_pac_id,
       coalesce(sum(number_procedures) FILTER (hcpcs_drug_indicator <> 'Y'), 0)::BIGINT AS n_procedures,
       coalesce(sum(number_procedures) FILTER (hcpcs_drug_indicator = 'Y'), 0)::BIGINT AS n_drugs,
       count(DISTINCT npi) AS n_clinicians
FROM summary GROUP BY ROLLUP (state, zip_code, group_practice_pac_id)
"""

STATE_VS_NATIONAL_MIX = f"""
{_SUMMARY_CTE}
SELECT state, kind, hcpcs_code, n::BIGINT AS number_procedures,
       100 * n / sum(n) OVER (PARTITION BY state, kind) AS state_pct,
       100 * sum(n) OVER (PARTITION BY kind, hcpcs_code) / sum(n) OVER (PARTITION BY kind) AS national_pct,
       state_pct / national_pct AS ratio
FROM (SELECT state, if(hcpcs_drug_indicator = 'Y', 'drug', 'procedure') AS kind, hcpcs_code,
             sum(number_procedures) AS n
      FROM summary GROUP BY ALL)
"""
