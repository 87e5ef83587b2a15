WITH c AS (SELECT discourse_text, count(*) AS n FROM train_discourses GROUP BY discourse_text)
SELECT t.discourse_id, t.essay_id, t.discourse_text, t.discourse_type, t.discourse_effectiveness
FROM train_discourses t JOIN c ON t.discourse_text IS NOT DISTINCT FROM c.discourse_text
WHERE c.n > 1
