-- Folded keywords making up at least 1% of June and July searches (exact counts).
WITH s AS (
  SELECT trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS keyword_norm FROM search_log
  WHERE (folder LIKE '202206%' OR folder LIKE '202207%') AND keyword IS NOT NULL
), c AS (SELECT keyword_norm, COUNT(*) AS n FROM s GROUP BY 1)
SELECT keyword_norm, CAST(n AS DOUBLE) AS searches_est FROM c
WHERE keyword_norm <> '' AND n >= 0.01 * (SELECT COUNT(*) FROM s)
