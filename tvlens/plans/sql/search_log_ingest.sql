-- June and July searches, one row per search_id, with the period of their folder.
SELECT search_id, period, folder, searched_at, user_id, keyword, platform FROM (
  SELECT DISTINCT search_id, CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, folder, searched_at, user_id, keyword, platform
  FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
)
