WITH u AS (SELECT * FROM fold_scores
           WHERE Ineffective IS NOT NULL AND Adequate IS NOT NULL AND Effective IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY discourse_id, fold
                                   ORDER BY scored_at DESC, Ineffective, Adequate, Effective) AS r FROM u),
kept AS (SELECT discourse_id, fold, Ineffective, Adequate, Effective, scored_at FROM k WHERE r = 1),
z AS (SELECT discourse_id, avg(ln(greatest(Ineffective, 1e-15))) AS z0, avg(ln(greatest(Adequate, 1e-15))) AS z1,
             avg(ln(greatest(Effective, 1e-15))) AS z2, CAST(count(*) AS INTEGER) AS n_folds
      FROM kept GROUP BY discourse_id),
e AS (SELECT *, greatest(z0, z1, z2) AS m FROM z),
x AS (SELECT discourse_id, n_folds, exp(z0 - m) AS e0, exp(z1 - m) AS e1, exp(z2 - m) AS e2 FROM e)
SELECT discourse_id, e0 / (e0 + e1 + e2) AS Ineffective, e1 / (e0 + e1 + e2) AS Adequate,
       e2 / (e0 + e1 + e2) AS Effective, n_folds
FROM x
