WITH ids AS (SELECT DISTINCT discourse_id FROM train_discourses)
SELECT discourse_id,
       row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || discourse_id), 1, 8))::BIGINT, discourse_id) - 1
         AS shuffled_pos
FROM ids
