-- For each prefix of up to 20 characters, the ten folded keywords with most users that begin with it.
WITH k AS (
  SELECT trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS norm, user_id
  FROM search_log WHERE user_id IS NOT NULL AND keyword IS NOT NULL
), u AS (
  SELECT norm, COUNT(DISTINCT user_id) AS users FROM k WHERE norm <> '' GROUP BY norm
), p AS (
  SELECT norm, users, substring(norm, 1, i) AS prefix FROM u, generate_series(1, 20) AS s(i) WHERE i <= length(norm)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY users DESC, norm) AS rank FROM p WHERE prefix NOT LIKE '% '
)
SELECT prefix, rank, norm AS keyword_norm, users FROM r WHERE rank <= 10
