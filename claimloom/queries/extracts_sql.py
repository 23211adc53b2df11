"""DuckDB SQL for validating and ingesting CSV extracts."""

from claimloom.schemas import REQUIRED_COLUMNS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_REQUIRED_COLUMN_VALUES = ", ".join(
    f"('{dataset}', {sorted(columns)})" for dataset, columns in REQUIRED_COLUMNS.items()
)
# ``fields`` is null for blank lines and lines with malformed quoting.
_PARSED_CTES = f"""
WITH lines AS (
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN
                  [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(',' || line_text, ',({_CSV_FIELD_PATTERN})', 1)] END AS fields
    FROM extract_lines),
headers AS (
    SELECT file_name, line_text AS header, fields AS raw_names,
           [if(name = 'national_provider_identifier', 'npi', name)
            FOR name IN [replace(lower(field), ' ', '_') FOR field IN fields]] AS names
    FROM lines WHERE line_no = 1 AND fields IS NOT NULL),
files AS (
    SELECT *, CASE WHEN required IS NULL THEN 'unknown_dataset' WHEN names IS NULL THEN 'no_header'
                   WHEN list_unique(names) < len(names) THEN 'collision'
                   WHEN list_has_all(names, required) THEN 'ok' ELSE 'missing_columns' END AS status
    FROM (SELECT file_name, split_part(file_name, '_', 1) AS dataset, count(*) FILTER (line_no > 1) AS n_lines
          FROM lines GROUP BY ALL)
    LEFT JOIN headers USING (file_name) LEFT JOIN (VALUES {_REQUIRED_COLUMN_VALUES}) datasets (dataset, required) USING (dataset))
"""


def _records_sql(dataset: str, lineage_columns: str = "file_name") -> str:
    select_exprs = [
        f"nullif(fields[list_position(names, '{column}')], '') AS {column}"
        for column in REQUIRED_COLUMNS[dataset]
    ]
    return f"""
    {_PARSED_CTES}
    SELECT {lineage_columns}, {", ".join(select_exprs)} FROM lines JOIN files USING (file_name)
    WHERE dataset = '{dataset}' AND status = 'ok' AND line_no > 1 AND fields IS NOT NULL AND line_text <> header
    """


def valid_records_sql(dataset: str) -> str:
    """Return SQL for the dataset's records whose field count matches the header, with file name and line number."""
    return _records_sql(dataset, "file_name, line_no") + "AND len(fields) = len(names)"


NORMALIZE_EXTRACT_HEADERS = f"""
{_PARSED_CTES}
SELECT *, count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM (SELECT file_name, generate_subscripts(names, 1)::INTEGER AS field_no,
             unnest(raw_names) AS raw_name, unnest(names) AS column_name
      FROM headers)
"""

VALIDATE_EXTRACT_FILES = f"""
{_PARSED_CTES}
SELECT file_name, dataset, status,
       if(comparable, coalesce(array_to_string([n FOR n IN required IF n NOT IN names], ','), ''), NULL)
           AS missing_columns,
       if(comparable, len([n FOR n IN names IF n NOT IN required]), NULL)::INTEGER AS n_extra,
       n_lines
FROM (SELECT *, status NOT IN ('unknown_dataset', 'no_header') AS comparable FROM files)
"""

INGEST_UTILIZATION_EXTRACTS = _records_sql("utilization")
INGEST_PROVIDER_EXTRACTS = _records_sql("providers")
INGEST_QUALITY_EXTRACTS = _records_sql("quality")

QUARANTINE_EXTRACT_LINES = f"""
{_PARSED_CTES}
SELECT file_name, line_no,
       CASE WHEN header IS NULL THEN 'no_header' WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN line_text = header THEN 'repeated_header' WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason,
       line_text
FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND reason IS NOT NULL
"""
