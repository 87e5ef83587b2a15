WITH r AS (SELECT DISTINCT * FROM test_discourses),
s AS (SELECT r.discourse_id,
             list_transform(list_filter(regexp_split_to_array(r.discourse_type || ' ' || r.discourse_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS a,
             list_transform(list_filter(regexp_split_to_array(e.essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS b,
             1 AS label
      FROM r JOIN essays e ON e.essay_id = r.essay_id AND e.split = 'test'
      WHERE r.discourse_text IS NOT NULL),
f AS (SELECT discourse_id, list_concat([1], list_slice(list_concat(a, b), 1, 1022), [2]) AS ids,
             label, len(a) + len(b) AS n_tokens FROM s),
k AS (SELECT *, (row_number() OVER (ORDER BY n_tokens, discourse_id) - 1) AS rank FROM f),
b AS (SELECT *, rank // 8 AS batch_id, max(len(ids)) OVER (PARTITION BY rank // 8) AS width FROM k),
p AS (SELECT discourse_id, rank, batch_id, label,
             list_concat(ids, list_transform(range(width - len(ids)), lambda x: 0)) AS ids,
             list_concat(list_transform(ids, lambda x: 1), list_transform(range(width - len(ids)), lambda x: 0)) AS mask
      FROM b)
SELECT batch_id, list(discourse_id ORDER BY rank) AS discourse_ids, list(ids ORDER BY rank) AS ids,
       list(mask ORDER BY rank) AS mask, list(label ORDER BY rank) AS targets
FROM p GROUP BY batch_id
