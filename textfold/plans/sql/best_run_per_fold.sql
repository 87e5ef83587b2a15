WITH d AS (SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at,
                     (valid_loss IS NULL OR isnan(valid_loss)),
                     CASE WHEN valid_loss IS NULL OR isnan(valid_loss) THEN NULL ELSE valid_loss END) AS r
           FROM eval_log),
one AS (SELECT run_id, step, valid_loss, fold FROM d WHERE r = 1),
fc AS (SELECT run_id, fold, count(*) AS n FROM eval_log GROUP BY ALL),
rf AS (SELECT run_id, fold FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, fold) AS r FROM fc)
       WHERE r = 1),
e AS (SELECT run_id, step, valid_loss AS loss, valid_loss IS NOT NULL AND NOT isnan(valid_loss) AS ok,
             row_number() OVER (PARTITION BY run_id ORDER BY step) AS i FROM one),
walk AS (
  WITH RECURSIVE w(run_id, i, best, best_step, misses, stop) AS (
    SELECT run_id, i, CASE WHEN ok THEN loss END, CASE WHEN ok THEN step END,
           CASE WHEN ok THEN 0 ELSE 1 END, CASE WHEN NOT ok AND 1 >= 5 THEN step END
    FROM e WHERE i = 1
    UNION ALL
    SELECT e.run_id, e.i,
           CASE WHEN e.ok AND (w.best IS NULL OR e.loss <= w.best - 0.001) THEN e.loss ELSE w.best END,
           CASE WHEN e.ok AND (w.best IS NULL OR e.loss <= w.best - 0.001) THEN e.step ELSE w.best_step END,
           CASE WHEN e.ok AND (w.best IS NULL OR e.loss <= w.best - 0.001) THEN 0 ELSE w.misses + 1 END,
           CASE WHEN NOT (e.ok AND (w.best IS NULL OR e.loss <= w.best - 0.001)) AND w.misses + 1 >= 5
                THEN e.step END
    FROM w JOIN e ON e.run_id = w.run_id AND e.i = w.i + 1
    WHERE w.stop IS NULL)
  SELECT * FROM w),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY i DESC) AS r FROM walk) WHERE r = 1),
ckpt AS (SELECT l.run_id, rf.fold, CAST(l.i AS INTEGER) AS n_evals, l.best_step, l.best AS best_loss,
                l.stop AS stop_step
         FROM last l JOIN rf USING (run_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fold ORDER BY best_loss, run_id) AS r,
                  count(*) OVER (PARTITION BY fold) AS n_runs FROM ckpt)
SELECT fold, run_id, best_step, best_loss, n_runs FROM ranked WHERE r = 1 AND best_loss IS NOT NULL
