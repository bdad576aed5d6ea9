-- read_vocabulary_size: DuckDB statement computing the same rows, over views named as the tables.
WITH lines AS (
    SELECT run_id, shard, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM result_shards
    WHERE kind = 'vocabulary_size'
    GROUP BY run_id, shard, line_no
),
kept AS (SELECT * FROM lines WHERE NOT regexp_matches(line, '^\s*$'))
SELECT run_id, regexp_extract(line, '(?s)^(.+)\t([0-9]+)$', 1) AS doc,
       CAST(regexp_extract(line, '(?s)^(.+)\t([0-9]+)$', 2) AS BIGINT) AS n_distinct
FROM kept WHERE regexp_matches(line, '(?s)^(.+)\t([0-9]+)$');
