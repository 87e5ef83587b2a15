WITH t AS (SELECT *, CASE discourse_effectiveness WHEN 'Ineffective' THEN 0 WHEN 'Adequate' THEN 1
                     WHEN 'Effective' THEN 2 END AS label FROM train_discourses),
pairs AS (
  SELECT 'discourse_id' AS column_name, discourse_id AS value FROM t
  UNION ALL SELECT 'essay_id', essay_id FROM t
  UNION ALL SELECT 'discourse_text', discourse_text FROM t
  UNION ALL SELECT 'discourse_type', discourse_type FROM t
  UNION ALL SELECT 'discourse_effectiveness', discourse_effectiveness FROM t),
counts AS (SELECT column_name, value, count(*) AS cnt FROM pairs WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS r FROM counts)
SELECT column_name, sum(cnt) AS n_non_null, count(*) AS n_unique,
       max(CASE WHEN r = 1 THEN value END) AS top, max(CASE WHEN r = 1 THEN cnt END) AS freq,
       NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q25,
       NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max_value
FROM ranked GROUP BY column_name
UNION ALL
SELECT 'label', count(label), NULL, NULL, NULL, avg(label), stddev_samp(label), min(label),
       quantile_cont(label, 0.25), quantile_cont(label, 0.5), quantile_cont(label, 0.75), max(label)
FROM t
