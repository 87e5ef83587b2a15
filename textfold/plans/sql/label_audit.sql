WITH c AS (SELECT discourse_text, count(*) AS n FROM train_discourses GROUP BY discourse_text),
rows_ AS (SELECT t.*, c.n > 1 AS dup FROM train_discourses t
          JOIN c ON t.discourse_text IS NOT DISTINCT FROM c.discourse_text),
groups AS (SELECT discourse_type, discourse_text FROM rows_
           WHERE dup AND discourse_text IS NOT NULL AND discourse_type IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT discourse_effectiveness) > 1),
gtexts AS (SELECT DISTINCT discourse_text FROM groups),
per_type_groups AS (SELECT discourse_type, count(*) AS g FROM groups GROUP BY discourse_type)
SELECT r.discourse_type, count(*) AS n_rows, count(*) FILTER (WHERE dup) AS n_duplicate_rows,
       coalesce(any_value(p.g), 0) AS n_conflict_groups,
       count(*) FILTER (WHERE dup AND r.discourse_text IN (SELECT discourse_text FROM gtexts)) AS n_conflicting_rows
FROM rows_ r LEFT JOIN per_type_groups p ON r.discourse_type = p.discourse_type
GROUP BY r.discourse_type
