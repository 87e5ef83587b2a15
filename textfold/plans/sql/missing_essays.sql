SELECT 'train' AS split, essay_id, count(*) AS n_rows, count(DISTINCT discourse_id) AS n_ids
FROM train_discourses d
WHERE NOT EXISTS (SELECT 1 FROM essays e WHERE e.essay_id = d.essay_id AND e.split = 'train')
GROUP BY essay_id
UNION ALL
SELECT 'test', essay_id, count(*), count(DISTINCT discourse_id)
FROM test_discourses d
WHERE NOT EXISTS (SELECT 1 FROM essays e WHERE e.essay_id = d.essay_id AND e.split = 'test')
GROUP BY essay_id
