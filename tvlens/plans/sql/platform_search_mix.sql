-- Searches, searchers and share per platform and month.
WITH e AS (
  SELECT DISTINCT search_id, CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, folder, searched_at, user_id, keyword, platform
  FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
), c AS (
  SELECT period, platform, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users FROM e GROUP BY 1, 2
)
SELECT period, platform, searches, users, searches / SUM(searches) OVER (PARTITION BY period) AS share FROM c
