-- Searches per folded keyword in June and July 2022 and the change.
WITH e AS (
  SELECT DISTINCT search_id, CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, folder, searched_at, user_id, keyword, platform
  FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
), s AS (
  SELECT period, trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS keyword_norm FROM e WHERE keyword IS NOT NULL
), c AS (
  SELECT keyword_norm, COUNT(*) FILTER (WHERE period = 'June') AS june, COUNT(*) FILTER (WHERE period = 'July') AS july
  FROM s WHERE keyword_norm <> '' GROUP BY 1
)
SELECT keyword_norm, june, july, july - june AS change, CASE WHEN june <> 0 THEN july / june END AS growth FROM c
