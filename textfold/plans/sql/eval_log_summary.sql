WITH d AS (SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at,
                     (valid_loss IS NULL OR isnan(valid_loss)),
                     CASE WHEN valid_loss IS NULL OR isnan(valid_loss) THEN NULL ELSE valid_loss END) AS r
           FROM eval_log),
one AS (SELECT run_id, step, valid_loss, fold FROM d WHERE r = 1),
fc AS (SELECT run_id, fold, count(*) AS n FROM eval_log GROUP BY ALL),
rf AS (SELECT run_id, fold FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, fold) AS r FROM fc)
       WHERE r = 1)
SELECT l.run_id, rf.fold, count(*) AS n_rows, count(DISTINCT step) AS n_steps,
       count(*) - count(DISTINCT step) AS n_repeated,
       count(*) FILTER (WHERE valid_loss IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(valid_loss)) AS n_nan,
       min(valid_loss) FILTER (WHERE valid_loss IS NOT NULL AND NOT isnan(valid_loss)) AS min_loss,
       max(step) AS last_step, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM eval_log l JOIN rf USING (run_id) GROUP BY l.run_id, rf.fold
