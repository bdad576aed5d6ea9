-- stop_words: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
),
tok AS (
    SELECT doc, regexp_replace(raw, '[^a-z]', '', 'g') AS word
    FROM (SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-09]+')) AS raw FROM corpus)
)
SELECT word, count(*) AS n FROM tok WHERE word <> '' GROUP BY word
HAVING count(*) >= 4000;
