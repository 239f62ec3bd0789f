-- Searches and searchers per day folder and dictionary genre (June and July 2022).
WITH r AS (SELECT reply FROM model_replies WHERE reply IS NOT NULL),
l AS (SELECT unnest(regexp_split_to_array(reply, '\r?\n')) AS line FROM r),
p AS (
  SELECT string_split(line, '###') AS parts FROM l
  WHERE regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g') <> ''
    AND NOT starts_with(lower(regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g')), '# batch')
), kv AS (
  SELECT trim(parts[1], ' ') AS keyword, trim(parts[2], ' ') AS category FROM p WHERE len(parts) >= 2
), d AS (
  SELECT keyword, min(category) AS category FROM kv WHERE keyword <> '' AND category <> '' GROUP BY keyword
),
ev AS (
  SELECT DISTINCT search_id, folder, user_id, keyword FROM search_log
  WHERE (folder LIKE '202206%' OR folder LIKE '202207%') AND keyword IS NOT NULL
)
SELECT ev.folder, d.category, COUNT(*) AS searches, COUNT(DISTINCT ev.user_id) AS users
FROM ev LEFT JOIN d ON d.keyword = trim(ev.keyword, ' ')
GROUP BY 1, 2
