WITH t AS (SELECT discourse_type,
                  len(list_filter(regexp_split_to_array(discourse_text, '[ \t\r\n]+'), lambda x: x <> '')) AS w,
                  length(discourse_text) AS c
           FROM train_discourses WHERE discourse_text IS NOT NULL)
SELECT discourse_type, count(*) AS n_rows, avg(w) AS mean_words, CAST(max(w) AS INTEGER) AS max_words,
       avg(c) AS mean_chars, CAST(max(c) AS INTEGER) AS max_chars
FROM t GROUP BY discourse_type
