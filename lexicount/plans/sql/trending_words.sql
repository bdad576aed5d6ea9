-- trending_words: DuckDB statement computing the same rows, over views named as the tables.
WITH corpus AS (SELECT DISTINCT line_id, text, DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER) AS day FROM text_lines),
tok AS (SELECT day, regexp_replace(unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ "&#()\t\n\r\f,.:;?!\[\]''*\-]+')), '[^a-z]', '', 'g') AS word FROM corpus),
daily AS (SELECT day, word, count(*) AS n FROM tok WHERE word <> '' GROUP BY day, word),
totals AS (SELECT day, sum(n) AS t FROM daily GROUP BY day),
before AS (
    SELECT day, t, (SELECT coalesce(sum(b.t), 0) FROM totals b WHERE b.day BETWEEN a.day - 7 AND a.day - 1) AS p_all FROM totals a
),
counted AS (
    SELECT *, coalesce(sum(n) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS p
    FROM daily JOIN before USING (day)
),
expected AS (SELECT *, CAST(t AS DOUBLE) * (p + 1) / (p_all + 1) AS e FROM counted),
scored AS (SELECT day, word, n, round((n - e) / sqrt(e), 6) AS score FROM expected WHERE day >= (SELECT min(day) + 7 FROM corpus))
SELECT CAST(day AS DATE) AS day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored WHERE score > 0 QUALIFY rank <= 10;
