WITH f AS (SELECT *, Ineffective IS NULL OR Adequate IS NULL OR Effective IS NULL AS any_null FROM fold_scores),
per_fold AS (
  SELECT fold, count(*) AS n_rows,
         count(*) FILTER (WHERE any_null) AS n_null_rows,
         count(*) FILTER (WHERE coalesce(Ineffective < 0 OR Ineffective > 1, false)
                             OR coalesce(Adequate < 0 OR Adequate > 1, false)
                             OR coalesce(Effective < 0 OR Effective > 1, false)) AS n_out_of_range,
         count(*) FILTER (WHERE NOT any_null AND abs(Ineffective + Adequate + Effective - 1.0) > 1e-5) AS n_bad_sum
  FROM f GROUP BY fold),
ids AS (SELECT fold, discourse_id, count(*) AS c FROM f GROUP BY ALL)
SELECT p.fold, p.n_rows,
       (SELECT count(*) FROM ids WHERE ids.fold = p.fold AND c > 1) AS n_repeated_ids,
       p.n_null_rows, p.n_out_of_range, p.n_bad_sum,
       (SELECT count(*) FROM submission_template t
        WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.fold = p.fold AND ids.discourse_id = t.discourse_id)) AS n_missing_ids,
       (SELECT count(*) FROM ids WHERE ids.fold = p.fold
        AND discourse_id NOT IN (SELECT discourse_id FROM submission_template)) AS n_extra_ids
FROM per_fold p
