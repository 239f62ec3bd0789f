-- Each user's most searched folded keyword in June and July 2022.
WITH s AS (
  SELECT CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, user_id,
         trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS keyword_norm
  FROM search_log WHERE (folder LIKE '202206%' OR folder LIKE '202207%') AND user_id IS NOT NULL AND keyword IS NOT NULL
), c AS (
  SELECT period, user_id, keyword_norm, COUNT(*) AS n FROM s WHERE keyword_norm <> '' GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period, user_id ORDER BY n DESC, keyword_norm ASC) AS rn FROM c
)
SELECT period, user_id, keyword_norm, n AS searches FROM r WHERE rn = 1
