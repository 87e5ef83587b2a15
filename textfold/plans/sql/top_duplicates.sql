WITH c AS (SELECT discourse_text, count(*) AS n FROM train_discourses GROUP BY discourse_text),
dups AS (SELECT t.discourse_id, t.essay_id, t.discourse_text, t.discourse_type, t.discourse_effectiveness
         FROM train_discourses t JOIN c ON t.discourse_text IS NOT DISTINCT FROM c.discourse_text WHERE c.n > 1)
SELECT CAST(row_number() OVER (ORDER BY discourse_text ASC NULLS LAST, discourse_id) AS INTEGER) AS row_number, *
FROM (SELECT * FROM dups ORDER BY discourse_text ASC NULLS LAST, discourse_id LIMIT 10)
