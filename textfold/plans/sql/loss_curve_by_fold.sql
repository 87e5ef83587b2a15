WITH d AS (SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at,
                     (valid_loss IS NULL OR isnan(valid_loss)),
                     CASE WHEN valid_loss IS NULL OR isnan(valid_loss) THEN NULL ELSE valid_loss END) AS r
           FROM eval_log),
one AS (SELECT run_id, step, valid_loss, fold FROM d WHERE r = 1),
fc AS (SELECT run_id, fold, count(*) AS n FROM eval_log GROUP BY ALL),
rf AS (SELECT run_id, fold FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, fold) AS r FROM fc)
       WHERE r = 1)
SELECT fold, step, count(*) AS n_runs, avg(valid_loss) AS mean_loss, min(valid_loss) AS min_loss
FROM one WHERE valid_loss IS NOT NULL AND NOT isnan(valid_loss) GROUP BY fold, step
