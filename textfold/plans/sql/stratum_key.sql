SELECT discourse_id, essay_id, discourse_type || '_' || discourse_effectiveness AS stratum
FROM train_discourses
