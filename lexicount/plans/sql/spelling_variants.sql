-- spelling_variants: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (SELECT DISTINCT line_id, text FROM text_lines),
tok AS (SELECT regexp_replace(unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+')), '[^a-z]', '', 'g') AS word FROM corpus),
counted AS (SELECT word, count(*) AS n FROM tok WHERE length(word) >= 5 GROUP BY word),
pairs AS (
    SELECT a.word, a.n, b.word AS correction, b.n AS correction_n, CAST(levenshtein(a.word, b.word) AS INTEGER) AS edits
    FROM counted a JOIN counted b ON b.n >= 20 * a.n AND abs(length(a.word) - length(b.word)) <= 2
)
SELECT * FROM pairs WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY word ORDER BY edits, correction_n DESC, correction) = 1;
