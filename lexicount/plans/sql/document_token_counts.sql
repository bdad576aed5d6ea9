-- document_token_counts: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
),
tok AS (
    SELECT doc, regexp_replace(raw, '[^a-z]', '', 'g') AS word
    FROM (SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+')) AS raw FROM corpus)
),
lines AS (SELECT doc, count(*) AS n_lines FROM corpus GROUP BY doc),
toks AS (SELECT doc, count(*) AS n_tokens, count(*) FILTER (WHERE word = '') AS n_empty FROM tok GROUP BY doc)
SELECT lines.doc, n_lines, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_empty, 0) AS n_empty
FROM lines LEFT JOIN toks ON lines.doc = toks.doc;
