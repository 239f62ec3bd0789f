-- Meaningful lines of each answered request, with their 1-based position.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, batch_no, attempt, reply FROM model_replies WHERE reply IS NOT NULL),
l AS (
  SELECT request_id, batch_no, attempt, unnest(regexp_split_to_array(reply, '\r?\n')) AS line,
         unnest(range(1, len(regexp_split_to_array(reply, '\r?\n')) + 1)) AS line_no
  FROM r
)
SELECT request_id, CAST(line_no AS INTEGER) AS line_no, batch_no, attempt, line FROM l
WHERE regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g') <> ''
  AND NOT starts_with(lower(regexp_replace(line, '^[\t\n\v\f\r\x85\pZ]+|[\t\n\v\f\r\x85\pZ]+$', '', 'g')), '# batch')
