-- document_frequencies: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
),
tok AS (
    SELECT doc, regexp_replace(raw, '[^a-z]', '', 'g') AS word
    FROM (SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+')) AS raw FROM corpus)
),
tf AS (SELECT word, doc, count(*) AS tf FROM tok WHERE word <> '' GROUP BY word, doc)
SELECT word, count(*) AS n_docs, CAST(sum(tf) AS BIGINT) AS n FROM tf GROUP BY word;
