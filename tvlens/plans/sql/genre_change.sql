-- Per user, whether the genre of the top keyword changed from June to July.
WITH r AS (SELECT reply FROM model_replies WHERE reply IS NOT NULL),
l AS (SELECT unnest(regexp_split_to_array(reply, '\r?\n')) AS line FROM r),
p AS (
  SELECT string_split(line, '###') AS parts FROM l
  WHERE regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g') <> ''
    AND NOT starts_with(lower(regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g')), '# batch')
), kv AS (
  SELECT trim(parts[1], ' ') AS keyword, trim(parts[2], ' ') AS category FROM p WHERE len(parts) >= 2
), d AS (
  SELECT keyword, min(category) AS category FROM kv WHERE keyword <> '' AND category <> '' GROUP BY keyword
),
s AS (
  SELECT CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, user_id, keyword
  FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
), c AS (
  SELECT period, user_id, keyword, COUNT(*) AS n FROM s GROUP BY 1, 2, 3
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY period, user_id ORDER BY n DESC, keyword ASC NULLS LAST) AS rn FROM c
), t AS (SELECT period, user_id, keyword FROM rk WHERE rn = 1),
cmp AS (
  SELECT COALESCE(j.user_id, l.user_id) AS user_id, j.keyword AS June_Most_Search, l.keyword AS July_Most_Search
  FROM (SELECT * FROM t WHERE period = 'June') j FULL OUTER JOIN (SELECT * FROM t WHERE period = 'July') l
    ON j.user_id = l.user_id
),
e AS (
  SELECT cmp.user_id, trim(cmp.June_Most_Search, ' ') AS June_Most_Search, trim(cmp.July_Most_Search, ' ') AS July_Most_Search,
         dj.category AS June_Category, dl.category AS July_Category
  FROM cmp LEFT JOIN d dj ON dj.keyword = trim(cmp.June_Most_Search, ' ')
           LEFT JOIN d dl ON dl.keyword = trim(cmp.July_Most_Search, ' ')
)
SELECT user_id, June_Category, July_Category,
       CASE WHEN June_Category IS NOT NULL AND July_Category IS NOT NULL THEN June_Category <> July_Category END AS changed
FROM e WHERE user_id IS NOT NULL
