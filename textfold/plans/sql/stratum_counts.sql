WITH c AS (SELECT discourse_type, discourse_effectiveness, count(*) AS n FROM train_discourses
           WHERE discourse_type IS NOT NULL AND discourse_effectiveness IS NOT NULL GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY discourse_type) AS share FROM c
