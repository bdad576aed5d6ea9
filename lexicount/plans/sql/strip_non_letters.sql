-- strip_non_letters: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
),
raw AS (SELECT unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+')) AS raw_token FROM corpus)
SELECT raw_token, regexp_replace(raw_token, '[^a-z]', '', 'g') AS word, count(*) AS n
FROM raw GROUP BY raw_token;
