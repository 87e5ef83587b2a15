WITH c AS (SELECT discourse_text, count(*) AS n FROM train_discourses GROUP BY discourse_text),
dups AS (SELECT t.* FROM train_discourses t JOIN c ON t.discourse_text IS NOT DISTINCT FROM c.discourse_text
         WHERE c.n > 1)
SELECT discourse_type, discourse_text, count(DISTINCT discourse_effectiveness) AS nunique_discourse_effectiveness
FROM dups WHERE discourse_text IS NOT NULL AND discourse_type IS NOT NULL
GROUP BY discourse_type, discourse_text HAVING count(DISTINCT discourse_effectiveness) > 1
