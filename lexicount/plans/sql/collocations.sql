-- collocations: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (SELECT DISTINCT line_id, path, line_no, text FROM text_lines),
split AS (
    SELECT path, line_no, line_id,
        regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+') AS raws
    FROM corpus
),
tok AS (SELECT path, line_no, line_id, generate_subscripts(raws, 1) AS pos, regexp_replace(unnest(raws), '[^a-z]', '', 'g') AS word FROM split),
run AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY path ORDER BY line_no, line_id, pos) AS second_word
    FROM tok WHERE word <> ''
),
pair AS (SELECT first_word, second_word, count(*) AS n FROM run WHERE second_word IS NOT NULL GROUP BY ALL),
sums AS (
    SELECT *, sum(n) OVER (PARTITION BY first_word)::DOUBLE AS a, sum(n) OVER (PARTITION BY second_word)::DOUBLE AS b, sum(n) OVER ()::DOUBLE AS t
    FROM pair
),
cells AS (
    SELECT first_word, second_word, n, unnest([
        {'o': n::DOUBLE, 'e': a * b / t}, {'o': a - n, 'e': a * (t - b) / t},
        {'o': b - n, 'e': (t - a) * b / t}, {'o': t - a - b + n, 'e': (t - a) * (t - b) / t}
    ]) AS c
    FROM sums WHERE n >= 5 AND n > a * b / t
),
scored AS (
    SELECT first_word, second_word, n, round(2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END), 6) AS score
    FROM cells GROUP BY ALL
)
SELECT first_word, second_word, n, score FROM scored WHERE score >= 10.83;
