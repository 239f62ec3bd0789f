-- Spellings, searches, users and the top spelling per folded keyword.
WITH s AS (
  SELECT keyword, user_id, trim(regexp_replace(lower(replace(replace(strip_accents(keyword), 'đ', 'd'), 'Đ', 'd')), '[\t\n\v\f\r\x85\pZ]+', ' ', 'g'), ' ') AS keyword_norm FROM search_log WHERE keyword IS NOT NULL
), k AS (
  SELECT keyword_norm, keyword, COUNT(*) AS n FROM s WHERE keyword_norm <> '' GROUP BY 1, 2
), top AS (
  SELECT keyword_norm, keyword AS top_spelling FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword_norm ORDER BY n DESC, keyword ASC) AS rn FROM k) WHERE rn = 1
)
SELECT g.keyword_norm, g.variants, g.searches, u.users, t.top_spelling
FROM (SELECT keyword_norm, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS searches FROM k GROUP BY 1) g
JOIN (SELECT keyword_norm, COUNT(DISTINCT user_id) AS users FROM s WHERE keyword_norm <> '' GROUP BY 1) u USING (keyword_norm)
JOIN top t USING (keyword_norm)
