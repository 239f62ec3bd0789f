-- The June/July comparison with lexical-rule genres of the space-trimmed keywords.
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
tr AS (SELECT user_id, trim(June_Most_Search, ' ') AS j, trim(July_Most_Search, ' ') AS l FROM cmp)
SELECT user_id, j AS June_Most_Search, l AS July_Most_Search, CASE WHEN contains(lower(j), 'vtv') OR contains(lower(j), 'htv') OR contains(lower(j), 'channel') THEN 'TV Channel'
            WHEN contains(lower(j), 'running') OR contains(lower(j), 'master key') OR contains(lower(j), 'reality') THEN 'Reality Show'
            WHEN contains(lower(j), 'sex') OR contains(lower(j), 'romantic') OR contains(lower(j), 'love') THEN 'Romance'
            WHEN contains(lower(j), 'potter') OR contains(lower(j), 'hogwarts') THEN 'Drama' END AS June_Category, CASE WHEN contains(lower(l), 'vtv') OR contains(lower(l), 'htv') OR contains(lower(l), 'channel') THEN 'TV Channel'
            WHEN contains(lower(l), 'running') OR contains(lower(l), 'master key') OR contains(lower(l), 'reality') THEN 'Reality Show'
            WHEN contains(lower(l), 'sex') OR contains(lower(l), 'romantic') OR contains(lower(l), 'love') THEN 'Romance'
            WHEN contains(lower(l), 'potter') OR contains(lower(l), 'hogwarts') THEN 'Drama' END AS July_Category FROM tr
