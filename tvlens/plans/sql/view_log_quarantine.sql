-- Rejected viewing records, one row per log_id, with the first reason.
SELECT DISTINCT log_id, file_date,
       CASE WHEN _source IS NULL THEN 'no_body'
            WHEN _source.Contract IS NULL OR _source.Contract = '0' THEN 'bad_contract'
            ELSE 'bad_duration' END AS reason
FROM view_log
WHERE _source IS NULL OR _source.Contract IS NULL OR _source.Contract = '0'
   OR _source.TotalDuration IS NULL OR _source.TotalDuration < 0
