-- ngram_counts: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (SELECT DISTINCT line_id, path, line_no, text FROM text_lines),
split AS (
    SELECT path, line_no, line_id,
        regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+') AS raws
    FROM corpus
),
tok AS (SELECT path, line_no, line_id, generate_subscripts(raws, 1) AS pos, regexp_replace(unnest(raws), '[^a-z]', '', 'g') AS word FROM split),
run AS (
    SELECT regexp_extract(path, '[^/]*$') AS doc, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM tok WHERE word <> '' WINDOW w AS (PARTITION BY path ORDER BY line_no, line_id, pos)
)
SELECT word || ' ' || second || ' ' || third AS phrase, count(*) AS n, count(DISTINCT doc) AS n_docs
FROM run WHERE third IS NOT NULL GROUP BY phrase;
