-- tokenizer_profile_diff: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
),
tok_index AS (
    SELECT doc, regexp_replace(raw, '[^a-z]', '', 'g') AS word
    FROM (SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+')) AS raw FROM corpus)
),
tok_stopword AS (
    SELECT doc, regexp_replace(raw, '[^a-z]', '', 'g') AS word
    FROM (SELECT doc, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-09]+')) AS raw FROM corpus)
),
a AS (SELECT word, count(*) AS n FROM tok_index WHERE word <> '' GROUP BY word),
b AS (SELECT word, count(*) AS n FROM tok_stopword WHERE word <> '' GROUP BY word)
SELECT coalesce(a.word, b.word) AS word, coalesce(a.n, 0) AS n_index, coalesce(b.n, 0) AS n_stopword
FROM a FULL OUTER JOIN b ON a.word = b.word
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0);
