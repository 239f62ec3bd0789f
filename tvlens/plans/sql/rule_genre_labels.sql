-- Lexical-rule genres of the vocabulary keywords.
WITH s AS (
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
v AS (SELECT DISTINCT keyword FROM (SELECT June_Most_Search AS keyword FROM cmp UNION ALL SELECT July_Most_Search FROM cmp))
SELECT keyword,
       CASE WHEN contains(lower(keyword), 'vtv') OR contains(lower(keyword), 'htv') OR contains(lower(keyword), 'channel') THEN 'TV Channel'
            WHEN contains(lower(keyword), 'running') OR contains(lower(keyword), 'master key') OR contains(lower(keyword), 'reality') THEN 'Reality Show'
            WHEN contains(lower(keyword), 'sex') OR contains(lower(keyword), 'romantic') OR contains(lower(keyword), 'love') THEN 'Romance'
            WHEN contains(lower(keyword), 'potter') OR contains(lower(keyword), 'hogwarts') THEN 'Drama' END AS category
FROM v WHERE keyword IS NOT NULL
