WITH f AS (SELECT essay_id, split,
             list_concat([1], list_slice(list_transform(list_filter(regexp_split_to_array(essay_text, '[ \t\r\n]+'), lambda w: w <> ''), lambda w: 3 + ('0x' || substr(md5(w), 1, 8))::BIGINT % 497), 1, 1022), [2]) AS ids FROM essays),
units AS (SELECT t.token_id, sum(a.v * tanh(list_dot_product(t.vector::DOUBLE[], a.w) + a.b)) AS score
          FROM token_vectors t, attention_weights a GROUP BY t.token_id),
cnt AS (SELECT essay_id, split, tok, count(*) AS c FROM (SELECT essay_id, split, unnest(ids) AS tok FROM f) GROUP BY ALL),
scored AS (SELECT c.*, u.score, max(u.score) OVER (PARTITION BY essay_id, split) AS top
           FROM cnt c JOIN units u ON u.token_id = c.tok),
dims AS (SELECT token_id, unnest(vector)::DOUBLE AS v, generate_subscripts(vector, 1) AS d FROM token_vectors),
sums AS (SELECT essay_id, split, d, sum(c * exp(score - top) * v) AS s FROM scored JOIN dims ON tok = token_id GROUP BY ALL),
w AS (SELECT essay_id, split, sum(c * exp(score - top)) AS z FROM scored GROUP BY ALL)
SELECT essay_id, split, list(s / z ORDER BY d) AS pooled FROM sums JOIN w USING (essay_id, split)
GROUP BY essay_id, split, z
