-- Usage per file day and raw app code.
SELECT file_date, _source.AppName AS app_name, COUNT(*) AS records, COUNT(DISTINCT _source.Contract) AS contracts,
       CAST(SUM(_source.TotalDuration) AS BIGINT) AS duration,
       COALESCE(_source.AppName IN ('CHANNEL', 'RELAX', 'CHILD', 'FIMS', 'VOD', 'KPLUS', 'SPORT'), false) AS mapped
FROM view_log WHERE _source IS NOT NULL
GROUP BY file_date, _source.AppName
