SELECT CAST(row_number() OVER (ORDER BY discourse_id) AS INTEGER) AS row_number, *
FROM (SELECT discourse_id, essay_id, discourse_text, discourse_type, discourse_effectiveness
      FROM train_discourses ORDER BY discourse_id LIMIT 5)
