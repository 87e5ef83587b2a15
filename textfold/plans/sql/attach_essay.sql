WITH r AS (SELECT DISTINCT * FROM train_discourses)
SELECT r.discourse_id, r.essay_id, e.essay_text
FROM r JOIN essays e ON e.essay_id = r.essay_id AND e.split = 'train'
