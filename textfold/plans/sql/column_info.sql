WITH t AS (SELECT *, CASE discourse_effectiveness WHEN 'Ineffective' THEN 0 WHEN 'Adequate' THEN 1
                     WHEN 'Effective' THEN 2 END AS label FROM train_discourses)
SELECT 0 AS ordinal, 'discourse_id' AS column_name, 'string' AS data_type, count(discourse_id) AS non_null, count(*) AS n_rows FROM t
UNION ALL SELECT 1, 'essay_id', 'string', count(essay_id), count(*) FROM t
UNION ALL SELECT 2, 'discourse_text', 'string', count(discourse_text), count(*) FROM t
UNION ALL SELECT 3, 'discourse_type', 'string', count(discourse_type), count(*) FROM t
UNION ALL SELECT 4, 'discourse_effectiveness', 'string', count(discourse_effectiveness), count(*) FROM t
UNION ALL SELECT 5, 'label', 'int', count(label), count(*) FROM t
