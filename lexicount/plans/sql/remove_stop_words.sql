-- remove_stop_words: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
),
split AS (
    SELECT line_id, doc, list_transform(
        regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-09]+'),
        lambda raw: regexp_replace(raw, '[^a-z]', '', 'g')) AS words
    FROM corpus
),
frequent AS (
    SELECT list(word) AS words
    FROM (SELECT word FROM (SELECT unnest(words) AS word FROM split) WHERE word <> '' GROUP BY word HAVING count(*) >= 4000)
)
SELECT line_id, doc, list_filter(split.words, lambda w: w <> '' AND NOT list_contains(coalesce(frequent.words, []), w)) AS words
FROM split, frequent;
