-- read_inverted_index: DuckDB statement computing the same rows, over views named as the tables.
WITH lines AS (
    SELECT run_id, shard, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM result_shards
    WHERE kind = 'inverted_index'
    GROUP BY run_id, shard, line_no
),
kept AS (SELECT * FROM lines WHERE NOT regexp_matches(line, '^\s*$'))
SELECT run_id, regexp_extract(line, '(?s)^([^\t]+)\t(.+)$', 1) AS word,
       string_split(regexp_extract(line, '(?s)^([^\t]+)\t(.+)$', 2), ',') AS docs
FROM kept WHERE regexp_matches(line, '(?s)^([^\t]+)\t(.+)$');
