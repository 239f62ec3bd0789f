-- Each user's most searched raw keyword per month folder prefix.
WITH c AS (
  SELECT substr(folder, 1, 6) AS period, user_id, keyword, COUNT(*) AS n FROM search_log GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period, user_id ORDER BY n DESC, keyword ASC NULLS LAST) AS rn FROM c
)
SELECT period, user_id, keyword, n AS searches FROM r WHERE rn = 1
