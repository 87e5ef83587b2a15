SELECT discourse_type, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, discourse_type) AS INTEGER) AS rank
FROM train_discourses WHERE discourse_type IS NOT NULL GROUP BY discourse_type
