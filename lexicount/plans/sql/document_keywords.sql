-- document_keywords: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
),
tok AS (
    SELECT doc, regexp_replace(raw, '[^a-z]', '', 'g') AS word
    FROM (SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+')) AS raw FROM corpus)
),
tf AS (SELECT word, doc, count(*) AS tf FROM tok WHERE word <> '' GROUP BY word, doc),
weighed AS (SELECT *, sum(tf) OVER (PARTITION BY word) AS n, count(*) OVER (PARTITION BY word) AS df FROM tf),
scored AS (
    SELECT doc, word, tf, round(tf * ln((SELECT count(DISTINCT doc) FROM corpus) / df), 6) AS score
    FROM weighed WHERE n <= 4000
)
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS INTEGER) AS rank, word, tf, score
FROM scored QUALIFY rank <= 10;
