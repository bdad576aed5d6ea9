-- read_stop_words: DuckDB statement computing the same rows, over views named as the tables.
WITH lines AS (
    SELECT run_id, shard, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM result_shards
    WHERE kind = 'stop_words'
    GROUP BY run_id, shard, line_no
),
kept AS (SELECT * FROM lines WHERE NOT regexp_matches(line, '^\s*$'))
SELECT run_id, regexp_extract(line, '^([^,]+),([0-9]+)$', 1) AS word,
       CAST(regexp_extract(line, '^([^,]+),([0-9]+)$', 2) AS BIGINT) AS n
FROM kept WHERE regexp_matches(line, '^([^,]+),([0-9]+)$');
