"""DuckDB SQL for network queries, computed as connected components using minimum-label propagation."""


def _connected_components_cte(nodes: str, links: str) -> str:
    """Return the recursive ``labels`` CTE over the relations ``nodes (node)`` and ``links (node, link)``."""
    return f"""
    labels (node, label) USING KEY (node) AS (
        SELECT node, node FROM {nodes}
        UNION ALL
        SELECT known.node, min(offered.label)
        FROM (SELECT link, min(label) AS label FROM labels JOIN {links} USING (node) GROUP BY link) offered
        JOIN {links} reached USING (link) JOIN recurring.labels known ON known.node = reached.node
        WHERE offered.label < known.label GROUP BY known.node)
    """


PRACTICE_NETWORKS = f"""
WITH RECURSIVE staff AS (
    SELECT DISTINCT group_practice_pac_id AS node, npi AS link FROM providers_raw WHERE node IS NOT NULL),
{_connected_components_cte("(SELECT DISTINCT node FROM staff)", "staff")}
SELECT node AS group_practice_pac_id, label AS network_id, n_practices, n_clinicians
FROM labels JOIN (
    SELECT label, count(DISTINCT node) AS n_practices, count(DISTINCT link) AS n_clinicians
    FROM labels JOIN staff USING (node) GROUP BY label) USING (label)
"""

RESOLVE_PRACTICE_SITES = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT [left(zip_code, 5), line_1_street_address] AS node, phone_number,
           [CASE word WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'ROAD' THEN 'RD'
                      WHEN 'BOULEVARD' THEN 'BLVD' WHEN 'DRIVE' THEN 'DR' WHEN 'LANE' THEN 'LN' ELSE word END
            FOR word IN regexp_extract_all(translate(upper(line_1_street_address), '.,', ''), '[^ ]+')] AS words
    FROM providers_raw WHERE zip_code IS NOT NULL AND line_1_street_address IS NOT NULL),
links AS (
    SELECT node, ['words', node[1]] || words AS link FROM listings WHERE len(words) > 0
    UNION
    SELECT node, ['phone', node[1], words[1], phone_number] FROM listings
    WHERE len(words) > 0 AND phone_number IS NOT NULL),
{_connected_components_cte("(SELECT DISTINCT node FROM listings)", "links")}
SELECT node[1] AS zip5, node[2] AS line_1_street_address, label[2] AS site_address,
       count(*) OVER (PARTITION BY label) AS n_spellings
FROM labels
"""
