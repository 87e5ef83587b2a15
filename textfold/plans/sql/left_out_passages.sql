WITH passages AS (
    SELECT DISTINCT 'train' AS file, discourse_id, essay_id, discourse_text, discourse_type, discourse_effectiveness
    FROM train_discourses
    UNION ALL
    SELECT DISTINCT 'test', discourse_id, essay_id, discourse_text, discourse_type, NULL
    FROM test_discourses
), judged AS (
    SELECT *, discourse_text IS NULL AS no_text,
           NOT EXISTS (SELECT 1 FROM essays e WHERE e.essay_id = p.essay_id AND e.split = p.file) AS no_essay
    FROM passages p
)
SELECT * FROM judged WHERE no_text OR no_essay
