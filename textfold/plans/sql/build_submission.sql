WITH u AS (SELECT * FROM fold_scores
           WHERE Ineffective IS NOT NULL AND Adequate IS NOT NULL AND Effective IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY discourse_id, fold
                                   ORDER BY scored_at DESC, Ineffective, Adequate, Effective) AS r FROM u),
kept AS (SELECT discourse_id, fold, Ineffective, Adequate, Effective, scored_at FROM k WHERE r = 1)
SELECT t.discourse_id, k.Ineffective, k.Adequate, k.Effective, k.discourse_id IS NOT NULL AS matched
FROM submission_template t LEFT JOIN (SELECT * FROM kept WHERE fold = 0) k ON k.discourse_id = t.discourse_id
