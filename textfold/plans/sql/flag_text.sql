SELECT discourse_id, discourse_text, coalesce(discourse_text = 'I agree. ', false) AS flagged
FROM train_discourses
