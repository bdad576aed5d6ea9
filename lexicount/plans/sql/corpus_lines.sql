-- corpus_lines: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
)
SELECT line_id, doc, line_no, text FROM corpus;
