WITH r AS (SELECT row_number() OVER () AS rid, discourse_text FROM train_discourses
           WHERE discourse_text IS NOT NULL),
w AS (SELECT rid, unnest(list_filter(regexp_split_to_array(discourse_text, '[ \t\r\n]+'), lambda x: x <> '')) AS word
      FROM r),
c AS (SELECT word, count(*) AS n_occurrences, count(DISTINCT rid) AS n_passages FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, word) AS INTEGER) AS rank, word,
       n_occurrences, n_passages
FROM c ORDER BY n_occurrences DESC, word LIMIT 50
