WITH r AS (SELECT DISTINCT * FROM train_discourses)
SELECT CAST(('0x' || substr(md5(essay_id), 1, 8))::BIGINT % 5 AS INTEGER) AS kfold,
       discourse_effectiveness, count(*) AS n
FROM r WHERE discourse_effectiveness IS NOT NULL GROUP BY ALL
