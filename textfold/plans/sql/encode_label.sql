SELECT discourse_id, discourse_effectiveness,
       CAST(CASE discourse_effectiveness WHEN 'Ineffective' THEN 0 WHEN 'Adequate' THEN 1
            WHEN 'Effective' THEN 2 ELSE error('unknown label') END AS INTEGER) AS label
FROM train_discourses
