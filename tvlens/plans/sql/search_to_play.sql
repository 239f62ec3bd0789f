-- Per folded keyword: searches, those followed by a play within 30 minutes, the plays and the title played most.
WITH s AS (
  SELECT * FROM (SELECT DISTINCT ON (search_id) search_id, user_id, searched_at,
    trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS norm
  FROM search_log WHERE user_id IS NOT NULL AND searched_at IS NOT NULL AND keyword IS NOT NULL) WHERE norm <> ''
), p AS (
  SELECT * FROM (SELECT DISTINCT ON (play_id) play_id, user_id, started_at,
    trim(regexp_replace(lower(replace(replace(strip_accents(title), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS title
  FROM play_log WHERE user_id IS NOT NULL AND started_at IS NOT NULL AND title IS NOT NULL) WHERE title <> ''
), j AS (
  SELECT p.play_id, p.title, s.search_id, s.norm,
         row_number() OVER (PARTITION BY p.play_id ORDER BY s.searched_at DESC, s.search_id DESC) AS rn
  FROM p JOIN s ON p.user_id = s.user_id AND s.searched_at <= p.started_at AND s.searched_at >= p.started_at - INTERVAL 30 MINUTE
), a AS (
  SELECT norm, COUNT(DISTINCT search_id) AS played, COUNT(*) AS plays FROM j WHERE rn = 1 GROUP BY norm
), t AS (
  SELECT norm, title, COUNT(*) AS n, row_number() OVER (PARTITION BY norm ORDER BY COUNT(*) DESC, title) AS rn
  FROM j WHERE rn = 1 GROUP BY norm, title
), n AS (
  SELECT norm, COUNT(*) AS searches FROM s GROUP BY norm
)
SELECT n.norm AS keyword_norm, searches, coalesce(played, 0) AS played, coalesce(plays, 0) AS plays, t.title AS top_title, coalesce(t.n, 0) AS top_plays
FROM n LEFT JOIN a ON n.norm = a.norm LEFT JOIN t ON n.norm = t.norm AND t.rn = 1
