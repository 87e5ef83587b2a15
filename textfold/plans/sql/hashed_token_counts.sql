WITH r AS (SELECT DISTINCT * FROM train_discourses WHERE discourse_text IS NOT NULL),
t AS (SELECT discourse_id,
             CASE discourse_effectiveness WHEN 'Ineffective' THEN 0 WHEN 'Adequate' THEN 1
                  WHEN 'Effective' THEN 2 END AS label,
             unnest(list_transform(list_filter(regexp_split_to_array(discourse_type || ' ' || discourse_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497)) AS tok FROM r),
c AS (SELECT discourse_id, label, tok, count(*) AS n FROM t GROUP BY ALL)
SELECT r.discourse_id, coalesce(list(c.tok ORDER BY c.tok) FILTER (WHERE c.tok IS NOT NULL), []) AS token_ids,
       coalesce(list(c.n ORDER BY c.tok) FILTER (WHERE c.tok IS NOT NULL), []) AS counts,
       CASE r.discourse_effectiveness WHEN 'Ineffective' THEN 0 WHEN 'Adequate' THEN 1
            WHEN 'Effective' THEN 2 END AS label
FROM r LEFT JOIN c ON c.discourse_id = r.discourse_id
GROUP BY r.discourse_id, r.discourse_effectiveness
