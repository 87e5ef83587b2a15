WITH f AS (SELECT essay_id, split,
             list_concat([1], list_slice(list_transform(list_filter(regexp_split_to_array(essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497), 1, 1022), [2]) AS ids FROM essays),
cnt AS (SELECT essay_id, split, tok, count(*) AS c FROM (SELECT essay_id, split, unnest(ids) AS tok FROM f) GROUP BY ALL),
dims AS (SELECT token_id, unnest(vector)::DOUBLE AS v, generate_subscripts(vector, 1) AS d FROM token_vectors),
sums AS (SELECT essay_id, split, d, sum(c * v) AS s FROM cnt JOIN dims ON tok = token_id GROUP BY ALL),
lens AS (SELECT essay_id, split, len(ids) AS n FROM f),
pooled AS (SELECT essay_id, split, list(s / greatest(n, 1e-9) ORDER BY d) AS pooled
           FROM sums JOIN lens USING (essay_id, split) GROUP BY essay_id, split, n),
logits AS (SELECT p.*, list(list_dot_product(h.weight, p.pooled) + h.bias ORDER BY h.class_idx) AS z
           FROM pooled p, head_weights h GROUP BY ALL),
probs AS (SELECT *, list_transform(z, lambda x: exp(x - list_max(z))) AS ez FROM logits),
scored AS (SELECT *, list_transform(ez, lambda x: x / list_sum(ez)) AS p FROM probs)
SELECT essay_id, split, z AS logits FROM scored
