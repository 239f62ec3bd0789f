-- Searches per period, user and raw keyword in June and July 2022.
SELECT CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, user_id, keyword, COUNT(*) AS searches
FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
GROUP BY 1, 2, 3
