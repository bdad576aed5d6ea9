-- merge_shards: DuckDB statement computing the same rows, over views named as the tables.
WITH lines AS (
    SELECT run_id, any_value(kind) AS kind, regexp_replace(any_value(line), '\r$', '') AS line
    FROM result_shards
    GROUP BY run_id, shard, line_no
),
kept AS (
    SELECT *, CASE WHEN kind = 'stop_words' THEN split_part(line, ',', 1) ELSE split_part(line, chr(9), 1) END AS k
    FROM lines WHERE NOT regexp_matches(line, '^\s*$')
)
SELECT run_id, kind, row_number() OVER (PARTITION BY run_id ORDER BY k, line) AS position, line FROM kept;
