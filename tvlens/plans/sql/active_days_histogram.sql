-- Contracts per number of distinct active file days in April 2022.
WITH v AS (
  SELECT file_date, received_at, _source.Contract AS Contract, _source.Mac AS Mac, _source.TotalDuration AS TotalDuration, _source.AppName AS AppName,
         CASE _source.AppName WHEN 'CHANNEL' THEN 'Truyen Hinh' WHEN 'RELAX' THEN 'Giai Tri' WHEN 'CHILD' THEN 'Thieu Nhi'
              WHEN 'FIMS' THEN 'Phim Truyen' WHEN 'VOD' THEN 'Phim Truyen' WHEN 'KPLUS' THEN 'The Thao' WHEN 'SPORT' THEN 'The Thao' END AS type
  FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
    AND _source.AppName IN ('CHANNEL', 'RELAX', 'CHILD', 'FIMS', 'VOD', 'KPLUS', 'SPORT')
    AND file_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
), c AS (SELECT Contract, COUNT(DISTINCT file_date) AS d FROM v GROUP BY Contract)
SELECT CAST(d AS INTEGER) AS active_days, COUNT(*) AS contracts, CASE WHEN d > 4 THEN 'High' ELSE 'Low' END AS level
FROM c GROUP BY d
