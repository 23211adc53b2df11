"""DuckDB reference implementations of the corpus queries that can be expressed in SQL, used for comparison in tests."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, line_no)
), boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (boilerplate.content IS NULL), '') AS text,
           count(boilerplate.content) AS n_lines_removed
    FROM lines LEFT JOIN boilerplate ON lines.content = boilerplate.content
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
