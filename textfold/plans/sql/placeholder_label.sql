SELECT discourse_id, essay_id, discourse_text, discourse_type,
       'Adequate' AS discourse_effectiveness, CAST(1 AS INTEGER) AS label
FROM test_discourses
