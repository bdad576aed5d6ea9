-- corpus_statistics: DuckDB statement computing the same rows, over views named as the tables.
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
wi AS (SELECT word, count(*) AS n FROM tok_index WHERE word <> '' GROUP BY word)
SELECT
    (SELECT count(DISTINCT doc) FROM corpus) AS n_documents,
    (SELECT count(*) FROM corpus) AS n_lines,
    (SELECT count(*) FROM corpus WHERE text IS NULL) AS n_null_lines,
    (SELECT count(*) FROM tok_index) AS n_tokens_index,
    (SELECT count(*) FROM tok_stopword) AS n_tokens_stopword,
    (SELECT count(DISTINCT word) FROM tok_index WHERE word <> '') AS n_words_index,
    (SELECT count(DISTINCT word) FROM tok_stopword WHERE word <> '') AS n_words_stopword,
    (SELECT coalesce(max(n), 0) FROM wi) AS max_word_count;
