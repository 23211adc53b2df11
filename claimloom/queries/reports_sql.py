"""DuckDB SQL for the reports."""

from claimloom.queries.cleaning_sql import (
    BILLED_SERVICES,
    CLEAN_PROVIDERS,
    CLEAN_QUALITY,
    CLINICIAN_SPECIALTIES,
    CLINICIAN_VOLUMES,
    to_integer_sql,
)
from claimloom.schemas import (
    HOSPITAL_NAME_COLUMNS,
    HOSPITAL_CCN_COLUMNS,
    SECONDARY_SPECIALTY_COLUMNS,
)

HOSPITAL_MENTIONS = f"""
SELECT * FROM (
    SELECT npi, unnest([{", ".join(HOSPITAL_CCN_COLUMNS)}]) AS ccn, unnest([{", ".join(HOSPITAL_NAME_COLUMNS)}]) AS name
    FROM providers_raw)
WHERE npi IS NOT NULL AND ccn IS NOT NULL
"""

ALLOCATED_VOLUME_BY_STATE = f"""
SELECT state, count(DISTINCT npi) AS n_clinicians,
       sum(volume)::BIGINT AS reported_volume, sum(volume / n_locations) AS allocated_volume
FROM (SELECT npi, state, count(*) OVER (PARTITION BY npi) AS n_locations FROM ({CLEAN_PROVIDERS}))
JOIN ({CLINICIAN_VOLUMES}) USING (npi)
GROUP BY state
"""

HOSPITAL_SUMMARY = f"""
WITH mentions AS ({HOSPITAL_MENTIONS}),
names AS (
    SELECT ccn, first(name ORDER BY uses DESC, name) AS hospital_name
    FROM (SELECT ccn, name, count(*) AS uses FROM mentions WHERE name IS NOT NULL GROUP BY ALL) GROUP BY ccn)
SELECT ccn, hospital_name, count(*) AS n_clinicians,
       coalesce(sum(volume), 0)::BIGINT AS clinician_volume, avg(final_mips_score) AS mean_score
FROM (SELECT DISTINCT ccn, npi FROM mentions)
LEFT JOIN names USING (ccn) LEFT JOIN ({CLINICIAN_VOLUMES}) USING (npi) LEFT JOIN ({CLEAN_QUALITY}) USING (npi)
GROUP BY ccn, hospital_name
"""

SPECIALTY_COVERAGE = f"""
SELECT state, zip_code, specialty,
       count(DISTINCT npi) FILTER (specialty = primary_specialty) AS n_primary,
       count(DISTINCT npi) - n_primary AS n_secondary_only
FROM (SELECT npi, state, left(zip_code, 5) AS zip_code, primary_specialty,
             unnest([primary_specialty, {", ".join(SECONDARY_SPECIALTY_COLUMNS)}]) AS specialty
      FROM ({CLEAN_PROVIDERS}))
WHERE npi IS NOT NULL AND specialty IS NOT NULL
GROUP BY state, zip_code, specialty
"""

PRACTICE_SCORECARD = f"""
WITH practices AS (
    SELECT group_practice_pac_id, max(organization_legal_name) AS private_practice_name,
           count(DISTINCT [line_1_street_address, city, state, left(zip_code, 5)]) AS n_sites
    FROM providers_raw WHERE group_practice_pac_id IS NOT NULL GROUP BY ALL)
SELECT group_practice_pac_id, private_practice_name, n_sites,
       count(npi) AS n_clinicians,
       coalesce(sum(volume), 0)::BIGINT AS total_volume,
       count(final_mips_score) AS n_scored,
       avg(final_mips_score) AS mean_score,
       sum(final_mips_score * volume) / sum(volume) FILTER (final_mips_score IS NOT NULL) AS weighted_score
FROM practices JOIN (SELECT DISTINCT group_practice_pac_id, npi FROM providers_raw) USING (group_practice_pac_id)
LEFT JOIN ({CLINICIAN_VOLUMES}) USING (npi) LEFT JOIN ({CLEAN_QUALITY}) USING (npi)
GROUP BY ALL
"""

QUALITY_BY_SCHOOL = f"""
SELECT medical_school_name, TRY_CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       count(*) AS n_clinicians, count(final_mips_score) AS n_scored,
       avg(final_mips_score) AS mean_score, median(final_mips_score) AS median_score
FROM (SELECT npi, max(medical_school_name) AS medical_school_name, max({to_integer_sql("graduation_year", "INTEGER")}) AS year
      FROM providers_raw WHERE npi IS NOT NULL GROUP BY npi)
LEFT JOIN ({CLEAN_QUALITY}) USING (npi)
GROUP BY ALL
"""

BILLING_OUTLIERS = f"""
WITH billed AS (
    SELECT npi, hcpcs_code, primary_specialty, volume
    FROM ({BILLED_SERVICES}) JOIN ({CLINICIAN_SPECIALTIES}) USING (npi)),
peers AS (
    SELECT primary_specialty, hcpcs_code, count(*) AS n_peers,
           list(volume ORDER BY volume)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(volume ORDER BY volume)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM billed GROUP BY primary_specialty, hcpcs_code)
SELECT npi, hcpcs_code, primary_specialty, volume, n_peers, q1, q3
FROM billed JOIN peers USING (primary_specialty, hcpcs_code)
WHERE n_peers >= 10 AND volume > q3 + 3 * (q3 - q1)
"""
