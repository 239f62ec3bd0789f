-- Per user and month: searches, distinct keywords and days, first and last search.
WITH e AS (
  SELECT DISTINCT search_id, CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, folder, searched_at, user_id, keyword, platform
  FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
)
SELECT period, user_id, COUNT(*) AS searches, COUNT(DISTINCT keyword) AS keywords,
       COUNT(DISTINCT CAST(searched_at AS DATE)) AS days, MIN(searched_at) AS first_search, MAX(searched_at) AS last_search
FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2
