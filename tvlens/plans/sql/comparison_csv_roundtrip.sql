-- The search comparison, as read back from its CSV export.
WITH s AS (
  SELECT CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, user_id, keyword
  FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
), c AS (
  SELECT period, user_id, keyword, COUNT(*) AS n FROM s GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period, user_id ORDER BY n DESC, keyword ASC NULLS LAST) AS rn FROM c
), t AS (SELECT period, user_id, keyword FROM r WHERE rn = 1)
SELECT COALESCE(j.user_id, l.user_id) AS user_id, j.keyword AS June_Most_Search, l.keyword AS July_Most_Search
FROM (SELECT * FROM t WHERE period = 'June') j FULL OUTER JOIN (SELECT * FROM t WHERE period = 'July') l
  ON j.user_id = l.user_id
