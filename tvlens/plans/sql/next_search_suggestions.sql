-- For each folded keyword, the ten that users most often search next within 30 minutes.
WITH e AS (
  SELECT DISTINCT ON (search_id) search_id, user_id, searched_at,
         trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS norm
  FROM search_log WHERE user_id IS NOT NULL AND searched_at IS NOT NULL AND keyword IS NOT NULL
), o AS (
  SELECT user_id, norm, searched_at, lag(norm) OVER w AS before, lag(searched_at) OVER w AS before_at
  FROM e WHERE norm <> '' WINDOW w AS (PARTITION BY user_id ORDER BY searched_at, search_id)
), c AS (
  SELECT before AS keyword_norm, norm AS next_norm, COUNT(*) AS steps, COUNT(DISTINCT user_id) AS users
  FROM o WHERE before <> norm AND searched_at - before_at <= INTERVAL 30 MINUTE GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY keyword_norm ORDER BY steps DESC, next_norm) AS rank FROM c
)
SELECT keyword_norm, rank, next_norm, steps, users FROM r WHERE rank <= 10
