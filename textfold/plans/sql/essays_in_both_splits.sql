WITH tr AS (SELECT essay_id, essay_text FROM essays WHERE split = 'train'),
te AS (SELECT essay_id, essay_text FROM essays WHERE split = 'test')
SELECT tr.essay_id, tr.essay_text = te.essay_text AS same_text,
       (SELECT count(*) FROM train_discourses d WHERE d.essay_id = tr.essay_id) AS train_rows,
       (SELECT count(*) FROM test_discourses d WHERE d.essay_id = tr.essay_id) AS test_rows
FROM tr JOIN te ON tr.essay_id = te.essay_id
