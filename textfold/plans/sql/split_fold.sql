WITH r AS (SELECT DISTINCT * FROM train_discourses),
f AS (SELECT discourse_id, CAST(('0x' || substr(md5(essay_id), 1, 8))::BIGINT % 5 AS INTEGER) AS kfold FROM r)
SELECT discourse_id, kfold, CASE WHEN kfold = 2 THEN 'valid' ELSE 'train' END AS side FROM f
