-- split_index_tokens: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (
    SELECT DISTINCT line_id, regexp_extract(path, '[^/]*$') AS doc, line_no, text
    FROM text_lines
)
SELECT line_id, coalesce(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+'), []::VARCHAR[]) AS raw_tokens FROM corpus;
