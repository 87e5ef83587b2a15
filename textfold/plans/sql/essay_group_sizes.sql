WITH r AS (SELECT DISTINCT * FROM train_discourses),
s AS (SELECT essay_id, count(*) AS group_size FROM r GROUP BY essay_id)
SELECT group_size, count(*) AS n_essays FROM s GROUP BY group_size
