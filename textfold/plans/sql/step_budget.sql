WITH RECURSIVE r AS (SELECT DISTINCT * FROM train_discourses),
g AS (SELECT essay_id, count(*) AS w FROM r GROUP BY essay_id),
o AS (SELECT w, row_number() OVER (ORDER BY w DESC, essay_id) AS i FROM g),
walk(i, l0, l1, l2, l3, l4) AS (
  SELECT 0, 0, 0, 0, 0, 0
  UNION ALL
  SELECT o.i,
         l0 + CASE WHEN p.f = 0 THEN o.w ELSE 0 END, l1 + CASE WHEN p.f = 1 THEN o.w ELSE 0 END,
         l2 + CASE WHEN p.f = 2 THEN o.w ELSE 0 END, l3 + CASE WHEN p.f = 3 THEN o.w ELSE 0 END,
         l4 + CASE WHEN p.f = 4 THEN o.w ELSE 0 END
  FROM walk JOIN o ON o.i = walk.i + 1,
       LATERAL (SELECT CASE WHEN l0 <= l1 AND l0 <= l2 AND l0 <= l3 AND l0 <= l4 THEN 0
                            WHEN l1 <= l2 AND l1 <= l3 AND l1 <= l4 THEN 1
                            WHEN l2 <= l3 AND l2 <= l4 THEN 2
                            WHEN l3 <= l4 THEN 3 ELSE 4 END AS f) p),
loads AS (SELECT * FROM walk ORDER BY i DESC LIMIT 1),
per_fold AS (SELECT 0 AS fold, l0 AS n FROM loads UNION ALL SELECT 1, l1 FROM loads
             UNION ALL SELECT 2, l2 FROM loads UNION ALL SELECT 3, l3 FROM loads
             UNION ALL SELECT 4, l4 FROM loads),
t AS (SELECT fold, (SELECT sum(n) FROM per_fold) - n AS n_train FROM per_fold)
SELECT CAST(fold AS INTEGER) AS fold, n_train, CAST(floor(n_train / 8 / 1 * 5) AS BIGINT) AS num_train_steps,
       n_train / 8 AS steps_per_epoch
FROM t
