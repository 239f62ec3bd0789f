-- Per answered request: distinct sent keywords, answered, missing, and returned-but-unsent keywords.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, batch_no, attempt, keywords, reply FROM model_replies WHERE reply IS NOT NULL),
sent AS (SELECT DISTINCT request_id, trim(k, ' ') AS k FROM (SELECT request_id, unnest(keywords) AS k FROM r) WHERE k IS NOT NULL),
l AS (SELECT request_id, unnest(regexp_split_to_array(reply, '\r?\n')) AS line FROM r),
p AS (
  SELECT request_id, string_split(line, '###') AS parts FROM l
  WHERE regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g') <> ''
    AND NOT starts_with(lower(regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g')), '# batch')
), got AS (
  SELECT DISTINCT request_id, trim(parts[1], ' ') AS k FROM p
  WHERE len(parts) >= 2 AND trim(parts[1], ' ') <> '' AND trim(parts[2], ' ') <> ''
)
SELECT r.request_id, r.batch_no, r.attempt,
       (SELECT COUNT(*) FROM sent s WHERE s.request_id = r.request_id) AS sent,
       (SELECT COUNT(*) FROM sent s WHERE s.request_id = r.request_id AND s.k IN (SELECT k FROM got g WHERE g.request_id = r.request_id)) AS answered,
       (SELECT COUNT(*) FROM sent s WHERE s.request_id = r.request_id AND s.k NOT IN (SELECT k FROM got g WHERE g.request_id = r.request_id)) AS missing,
       (SELECT COUNT(*) FROM got g WHERE g.request_id = r.request_id AND g.k NOT IN (SELECT k FROM sent s WHERE s.request_id = r.request_id)) AS unknown
FROM r
