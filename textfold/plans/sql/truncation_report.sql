WITH tr AS (SELECT DISTINCT * FROM train_discourses),
te AS (SELECT DISTINCT * FROM test_discourses),
s AS (SELECT 'train' AS split, r.discourse_id,
             len(list_transform(list_filter(regexp_split_to_array(r.discourse_type || ' ' || r.discourse_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497)) + len(list_transform(list_filter(regexp_split_to_array(e.essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497)) AS n_tokens
      FROM tr r JOIN essays e ON e.essay_id = r.essay_id AND e.split = 'train'
      WHERE r.discourse_text IS NOT NULL
      UNION ALL
      SELECT 'test', r.discourse_id,
             len(list_transform(list_filter(regexp_split_to_array(r.discourse_type || ' ' || r.discourse_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497)) + len(list_transform(list_filter(regexp_split_to_array(e.essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497))
      FROM te r JOIN essays e ON e.essay_id = r.essay_id AND e.split = 'test'
      WHERE r.discourse_text IS NOT NULL)
SELECT split, count(*) AS n_samples, count(*) FILTER (WHERE n_tokens > 1022) AS n_truncated,
       coalesce(sum(n_tokens - 1022) FILTER (WHERE n_tokens > 1022), 0) AS tokens_dropped,
       CAST(max(n_tokens) AS INTEGER) AS max_n_tokens
FROM s GROUP BY split
