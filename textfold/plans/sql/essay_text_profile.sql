WITH t AS (SELECT split, strlen(essay_text) AS b,
                  len(list_filter(regexp_split_to_array(essay_text, '[ \t\r\n]+'), lambda x: x <> '')) AS w,
                  essay_text = '' AS empty, contains(essay_text, chr(13)) AS cr,
                  regexp_matches(replace(replace(essay_text, chr(13) || chr(10), chr(10)), chr(13), chr(10)),
                                 '\n[ \t]*\n') AS blank,
                  regexp_matches(essay_text, '[ \t\r\n\x{00A0}]$') AS trail,
                  contains(essay_text, '"') AS dq, regexp_matches(essay_text, '[^\x00-\x7F]') AS nonascii,
                  contains(essay_text, chr(160)) AS nbsp
           FROM essays)
SELECT split, count(*) AS n_files, min(b) AS bytes_min, quantile_cont(b, 0.5) AS bytes_median,
       max(b) AS bytes_max, min(w) AS words_min, quantile_cont(w, 0.5) AS words_median, max(w) AS words_max,
       count(*) FILTER (WHERE empty) AS n_empty, count(*) FILTER (WHERE cr) AS n_with_cr,
       count(*) FILTER (WHERE blank) AS n_blank_line, count(*) FILTER (WHERE trail) AS n_trailing_space,
       count(*) FILTER (WHERE dq) AS n_double_quote, count(*) FILTER (WHERE nonascii) AS n_non_ascii,
       count(*) FILTER (WHERE nbsp) AS n_nbsp
FROM t GROUP BY split
