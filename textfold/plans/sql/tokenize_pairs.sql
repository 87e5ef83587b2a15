WITH r AS (SELECT DISTINCT * FROM test_discourses),
s AS (SELECT r.discourse_id,
             list_transform(list_filter(regexp_split_to_array(r.discourse_type || ' ' || r.discourse_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS a,
             list_transform(list_filter(regexp_split_to_array(e.essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS b,
             1 AS label
      FROM r JOIN essays e ON e.essay_id = r.essay_id AND e.split = 'test'
      WHERE r.discourse_text IS NOT NULL)
SELECT discourse_id, list_concat(a, b) AS input_ids,
       list_concat(list_transform(a, lambda x: 0), list_transform(b, lambda x: 1)) AS token_type_ids,
       len(a) + len(b) AS n_tokens
FROM s
