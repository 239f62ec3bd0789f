-- Per contract and file day: viewing time, records and distinct content types.
WITH v AS (
  SELECT file_date, received_at, _source.Contract AS Contract, _source.Mac AS Mac, _source.TotalDuration AS TotalDuration, _source.AppName AS AppName,
         CASE _source.AppName WHEN 'CHANNEL' THEN 'Truyen Hinh' WHEN 'RELAX' THEN 'Giai Tri' WHEN 'CHILD' THEN 'Thieu Nhi'
              WHEN 'FIMS' THEN 'Phim Truyen' WHEN 'VOD' THEN 'Phim Truyen' WHEN 'KPLUS' THEN 'The Thao' WHEN 'SPORT' THEN 'The Thao' END AS type
  FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
    AND _source.AppName IN ('CHANNEL', 'RELAX', 'CHILD', 'FIMS', 'VOD', 'KPLUS', 'SPORT')
)
SELECT Contract, file_date, CAST(SUM(TotalDuration) AS BIGINT) AS duration, COUNT(*) AS records,
       CAST(COUNT(DISTINCT type) AS INTEGER) AS types
FROM v GROUP BY Contract, file_date
