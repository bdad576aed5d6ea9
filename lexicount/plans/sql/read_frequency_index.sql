-- read_frequency_index: DuckDB statement computing the same rows, over views named as the tables.
WITH lines AS (
    SELECT run_id, shard, line_no, regexp_replace(any_value(line), '\r$', '') AS line
    FROM result_shards
    WHERE kind = 'frequency_index'
    GROUP BY run_id, shard, line_no
),
kept AS (SELECT * FROM lines WHERE NOT regexp_matches(line, '^\s*$')),
split AS (
    SELECT run_id,
           split_part(line, chr(9), 1) AS word,
           string_split(
               regexp_replace(substr(line, strpos(line, chr(9)) + 1), '(#[0-9]+),', '\1' || chr(1), 'g'),
               chr(1)
           ) AS entries
    FROM kept
    WHERE strpos(line, chr(9)) > 0
),
parsed AS (
    SELECT run_id, word,
           list_transform(entries, lambda e: struct_pack(
               doc := regexp_extract(e, '(?s)^(.+)#([0-9]+)$', 1),
               tf := TRY_CAST(regexp_extract(e, '(?s)^(.+)#([0-9]+)$', 2) AS BIGINT),
               ok := regexp_matches(e, '(?s)^(.+)#([0-9]+)$')
           )) AS items
    FROM split
)
SELECT run_id, word,
       list_transform(items, lambda p: struct_pack(doc := p.doc, tf := p.tf)) AS postings
FROM parsed
WHERE length(word) > 0
  AND list_bool_and(list_transform(items, lambda p: p.ok AND p.tf IS NOT NULL));
