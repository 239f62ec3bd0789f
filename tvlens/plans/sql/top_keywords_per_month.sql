-- The twenty most searched folded keywords of June and of July 2022.
WITH e AS (
  SELECT DISTINCT search_id, CASE WHEN folder LIKE '202206%' THEN 'June' ELSE 'July' END AS period, folder, searched_at, user_id, keyword, platform
  FROM search_log WHERE folder LIKE '202206%' OR folder LIKE '202207%'
), s AS (
  SELECT period, user_id, trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS keyword_norm FROM e WHERE keyword IS NOT NULL
), c AS (
  SELECT period, keyword_norm, COUNT(*) AS searches, COUNT(DISTINCT user_id) AS users FROM s WHERE keyword_norm <> '' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY searches DESC, keyword_norm ASC) AS rank FROM c
)
SELECT period, CAST(rank AS INTEGER) AS rank, keyword_norm, searches, users FROM r WHERE rank <= 20
