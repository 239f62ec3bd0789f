-- Volume and quality counts per month folder prefix.
SELECT substr(folder, 1, 6) AS period, COUNT(*) AS rows, COUNT(DISTINCT search_id) AS distinct_events,
       COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT keyword) AS keywords,
       COUNT(*) FILTER (WHERE keyword IS NULL) AS null_keyword_rows,
       COUNT(*) FILTER (WHERE keyword IS NOT NULL AND regexp_replace(keyword, '[\t\n\v\f\r\x85\pZ]', '', 'g') = '') AS blank_keyword_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_rows,
       COUNT(*) FILTER (WHERE searched_at IS NOT NULL AND CAST(searched_at AS DATE) < strptime(folder, '%Y%m%d')::DATE) AS late_rows
FROM search_log GROUP BY 1
