-- rejected_shard_lines: DuckDB statement computing the same rows, over views named as the tables.
WITH lines AS (
    SELECT run_id, any_value(kind) AS kind, shard, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM result_shards
    WHERE kind IN ('stop_words', 'vocabulary_size', 'inverted_index', 'frequency_index')
    GROUP BY run_id, shard, line_no
),
kept AS (SELECT * FROM lines WHERE NOT regexp_matches(line, '^\s*$')),
freq AS (
    SELECT run_id, shard, line_no,
           strpos(line, chr(9)) > 0
           AND length(split_part(line, chr(9), 1)) > 0
           AND list_bool_and(list_transform(
               string_split(
                   regexp_replace(substr(line, strpos(line, chr(9)) + 1), '(#[0-9]+),', '\1' || chr(1), 'g'),
                   chr(1)
               ),
               lambda e: regexp_matches(e, '(?s)^(.+)#([0-9]+)$')
                         AND TRY_CAST(regexp_extract(e, '(?s)^(.+)#([0-9]+)$', 2) AS BIGINT) IS NOT NULL
           )) AS ok
    FROM kept
    WHERE kind = 'frequency_index'
)
SELECT k.run_id, k.kind, k.shard, k.line_no, k.line
FROM kept k LEFT JOIN freq f ON k.run_id = f.run_id AND k.shard = f.shard AND k.line_no = f.line_no
WHERE CASE k.kind
    WHEN 'stop_words' THEN NOT (regexp_matches(k.line, '^([^,]+),([0-9]+)$')
                                AND TRY_CAST(regexp_extract(k.line, '^([^,]+),([0-9]+)$', 2) AS BIGINT) IS NOT NULL)
    WHEN 'vocabulary_size' THEN NOT (regexp_matches(k.line, '(?s)^(.+)\t([0-9]+)$')
                                     AND TRY_CAST(regexp_extract(k.line, '(?s)^(.+)\t([0-9]+)$', 2) AS BIGINT) IS NOT NULL)
    WHEN 'inverted_index' THEN NOT regexp_matches(k.line, '(?s)^([^\t]+)\t(.+)$')
    ELSE NOT coalesce(f.ok, false)
END;
