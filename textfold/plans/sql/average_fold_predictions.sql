WITH u AS (SELECT * FROM fold_scores
           WHERE Ineffective IS NOT NULL AND Adequate IS NOT NULL AND Effective IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY discourse_id, fold
                                   ORDER BY scored_at DESC, Ineffective, Adequate, Effective) AS r FROM u),
kept AS (SELECT discourse_id, fold, Ineffective, Adequate, Effective, scored_at FROM k WHERE r = 1)
SELECT t.discourse_id, avg(k.Ineffective) AS Ineffective, avg(k.Adequate) AS Adequate,
       avg(k.Effective) AS Effective, CAST(count(*) AS INTEGER) AS n_folds
FROM submission_template t JOIN kept k ON k.discourse_id = t.discourse_id
GROUP BY t.discourse_id
