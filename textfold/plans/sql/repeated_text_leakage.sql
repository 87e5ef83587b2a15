WITH labelled AS (
    SELECT DISTINCT discourse_id, essay_id, discourse_text, discourse_type, discourse_effectiveness,
           CAST(('0x' || substr(md5(essay_id), 1, 8)) AS BIGINT) % 5 AS kfold
    FROM train_discourses
), held_out AS (
    SELECT CAST(kfold AS VARCHAR) AS held_out, kfold, discourse_type, discourse_text, discourse_effectiveness
    FROM labelled
    UNION ALL
    SELECT 'test', -1, discourse_type, discourse_text, NULL
    FROM (SELECT DISTINCT discourse_id, essay_id, discourse_text, discourse_type FROM test_discourses)
), judged AS (
    SELECT h.held_out, h.discourse_text IS NOT NULL AS has_text,
           EXISTS (SELECT 1 FROM labelled t WHERE t.kfold <> h.kfold AND t.discourse_type = h.discourse_type
                   AND t.discourse_text = h.discourse_text) AS seen,
           EXISTS (SELECT 1 FROM labelled t WHERE t.kfold <> h.kfold AND t.discourse_type = h.discourse_type
                   AND t.discourse_text = h.discourse_text
                   AND t.discourse_effectiveness = h.discourse_effectiveness) AS same_label
    FROM held_out h
)
SELECT held_out, count(*) FILTER (has_text) AS n_passages, count(*) FILTER (has_text AND seen) AS n_seen,
       CASE WHEN held_out <> 'test' THEN count(*) FILTER (has_text AND same_label) END AS n_seen_same_label
FROM judged GROUP BY held_out
