WITH r AS (SELECT DISTINCT * FROM train_discourses),
s AS (SELECT r.discourse_id, r.discourse_type,
             list_transform(list_filter(regexp_split_to_array(r.discourse_type || ' ' || r.discourse_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS a,
             list_transform(list_filter(regexp_split_to_array(e.essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497) AS b,
             CASE r.discourse_effectiveness WHEN 'Ineffective' THEN 0 WHEN 'Adequate' THEN 1
                  WHEN 'Effective' THEN 2 END AS label
      FROM r JOIN essays e ON e.essay_id = r.essay_id AND e.split = 'train'
      WHERE r.discourse_text IS NOT NULL),
f AS (SELECT discourse_id, discourse_type, label,
             list_concat([1], list_slice(list_concat(a, b), 1, 1022), [2]) AS ids FROM s),
cnt AS (SELECT discourse_id, discourse_type, label, tok, count(*) AS c FROM (SELECT discourse_id, discourse_type, label, unnest(ids) AS tok FROM f) GROUP BY ALL),
dims AS (SELECT token_id, unnest(vector)::DOUBLE AS v, generate_subscripts(vector, 1) AS d FROM token_vectors),
sums AS (SELECT discourse_id, discourse_type, label, d, sum(c * v) AS s FROM cnt JOIN dims ON tok = token_id GROUP BY ALL),
lens AS (SELECT discourse_id, discourse_type, label, len(ids) AS n FROM f),
pooled AS (SELECT discourse_id, discourse_type, label, list(s / greatest(n, 1e-9) ORDER BY d) AS pooled
           FROM sums JOIN lens USING (discourse_id, discourse_type, label) GROUP BY discourse_id, discourse_type, label, n),
logits AS (SELECT p.*, list(list_dot_product(h.weight, p.pooled) + h.bias ORDER BY h.class_idx) AS z
           FROM pooled p, head_weights h GROUP BY ALL),
probs AS (SELECT *, list_transform(z, lambda x: exp(x - list_max(z))) AS ez FROM logits),
scored AS (SELECT *, list_transform(ez, lambda x: x / list_sum(ez)) AS p FROM probs)
SELECT discourse_type, count(*) AS n_samples,
       avg(list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[label + 1]) AS mean_loss
FROM scored GROUP BY discourse_type
