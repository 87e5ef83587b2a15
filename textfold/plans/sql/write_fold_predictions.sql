WITH u AS (SELECT * FROM fold_scores
           WHERE Ineffective IS NOT NULL AND Adequate IS NOT NULL AND Effective IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY discourse_id, fold
                                   ORDER BY scored_at DESC, Ineffective, Adequate, Effective) AS r FROM u)
SELECT discourse_id, fold, Ineffective, Adequate, Effective FROM k WHERE r = 1
