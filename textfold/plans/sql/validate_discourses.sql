WITH tr AS (SELECT 'train' AS file, discourse_id, essay_id, discourse_text, discourse_type,
                   discourse_effectiveness FROM train_discourses),
te AS (SELECT 'test' AS file, discourse_id, essay_id, discourse_text, discourse_type,
              NULL::VARCHAR AS discourse_effectiveness FROM test_discourses),
allrows AS (SELECT * FROM tr UNION ALL SELECT * FROM te),
copies AS (SELECT file, discourse_id, essay_id, discourse_text, discourse_type, discourse_effectiveness,
                  count(*) AS k FROM allrows GROUP BY ALL),
flags AS (SELECT c.*, NOT EXISTS (SELECT 1 FROM essays e WHERE e.essay_id = c.essay_id AND e.split = c.file) AS missing,
                 count(*) OVER (PARTITION BY file, discourse_id) AS variants,
                 sum(k) OVER (PARTITION BY file, discourse_id) AS stored
          FROM copies c),
reasons AS (
  SELECT file, discourse_id, 'null_text' AS reason, sum(k) AS n_rows FROM flags WHERE discourse_text IS NULL GROUP BY ALL
  UNION ALL SELECT file, discourse_id, 'missing_essay', sum(k) FROM flags WHERE missing GROUP BY ALL
  UNION ALL SELECT file, discourse_id, 'repeated_row', sum(k) FROM flags WHERE k > 1 GROUP BY ALL
  UNION ALL SELECT file, discourse_id, 'conflicting_id', max(stored) FROM flags WHERE variants > 1 GROUP BY ALL
  UNION ALL SELECT file, discourse_id, 'bad_label', sum(k) FROM flags
            WHERE file = 'train' AND (discourse_effectiveness IS NULL
                  OR discourse_effectiveness NOT IN ('Ineffective', 'Adequate', 'Effective')) GROUP BY ALL)
SELECT * FROM reasons
