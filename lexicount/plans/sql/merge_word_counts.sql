-- merge_word_counts: DuckDB statement computing the same rows, over views named as the tables.
SELECT word, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT DISTINCT batch_id, word, n FROM count_batches WHERE word <> '')
GROUP BY word;
