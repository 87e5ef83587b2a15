WITH r AS (SELECT DISTINCT * FROM train_discourses),
s AS (SELECT r.discourse_id,
             list_transform(list_filter(regexp_split_to_array(r.discourse_type || ' ' || r.discourse_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS a,
             list_transform(list_filter(regexp_split_to_array(e.essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS b,
             CASE r.discourse_effectiveness WHEN 'Ineffective' THEN 0 WHEN 'Adequate' THEN 1
                  WHEN 'Effective' THEN 2 END AS label
      FROM r JOIN essays e ON e.essay_id = r.essay_id AND e.split = 'train'
      WHERE r.discourse_text IS NOT NULL),
f AS (SELECT discourse_id, list_concat([1], list_slice(list_concat(a, b), 1, 1022), [2]) AS ids,
             label, len(a) + len(b) AS n_tokens FROM s),
k AS (SELECT discourse_id, row_number() OVER (ORDER BY n_tokens, discourse_id) - 1 AS rank FROM f)
SELECT discourse_id, rank, rank // 8 AS batch_id FROM k
