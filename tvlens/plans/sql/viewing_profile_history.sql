-- Runs of days in April 2022 over which a contract's favourite type, taste and activity level stay the same.
WITH v AS (
  SELECT file_date, _source.Contract AS Contract, _source.TotalDuration AS TotalDuration,
         CASE _source.AppName WHEN 'CHANNEL' THEN 'Truyen Hinh' WHEN 'RELAX' THEN 'Giai Tri' WHEN 'CHILD' THEN 'Thieu Nhi'
              WHEN 'FIMS' THEN 'Phim Truyen' WHEN 'VOD' THEN 'Phim Truyen' WHEN 'KPLUS' THEN 'The Thao' WHEN 'SPORT' THEN 'The Thao' END AS type
  FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
    AND _source.AppName IN ('CHANNEL', 'RELAX', 'CHILD', 'FIMS', 'VOD', 'KPLUS', 'SPORT')
    AND file_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
), days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2022-04-01', TIMESTAMP '2022-04-30', INTERVAL 1 DAY) AS g(d)
), t AS (
  SELECT day, Contract, COUNT(DISTINCT file_date) AS active,
         SUM(CASE WHEN type = 'Giai Tri' THEN TotalDuration END) AS gt, SUM(CASE WHEN type = 'Phim Truyen' THEN TotalDuration END) AS pt,
         SUM(CASE WHEN type = 'The Thao' THEN TotalDuration END) AS tt, SUM(CASE WHEN type = 'Thieu Nhi' THEN TotalDuration END) AS tn,
         SUM(CASE WHEN type = 'Truyen Hinh' THEN TotalDuration END) AS th
  FROM v JOIN days ON file_date <= day GROUP BY day, Contract
), s AS (
  SELECT day, Contract, greatest(gt, pt, tt, tn, th) AS top,
         CASE WHEN th = top THEN 'Truyen Hinh' WHEN pt = top THEN 'Phim Truyen' WHEN tt = top THEN 'The Thao'
              WHEN tn = top THEN 'Thieu Nhi' WHEN gt = top THEN 'Giai Tri' END AS MostWatch,
         concat_ws('-', CASE WHEN gt IS NOT NULL THEN 'Giai Tri' END, CASE WHEN pt IS NOT NULL THEN 'Phim Truyen' END,
                   CASE WHEN tt IS NOT NULL THEN 'The Thao' END, CASE WHEN tn IS NOT NULL THEN 'Thieu Nhi' END,
                   CASE WHEN th IS NOT NULL THEN 'Truyen Hinh' END) AS Taste,
         CASE WHEN active > 4 THEN 'High' ELSE 'Low' END AS Active
  FROM t
), c AS (
  SELECT *, lag(day) OVER w IS NULL OR lag(MostWatch) OVER w IS DISTINCT FROM MostWatch OR lag(Taste) OVER w <> Taste
            OR lag(Active) OVER w <> Active AS changed
  FROM s WINDOW w AS (PARTITION BY Contract ORDER BY day)
)
SELECT Contract, day AS valid_from, CAST(lead(day) OVER (PARTITION BY Contract ORDER BY day) - 1 AS DATE) AS valid_to, MostWatch, Taste, Active
FROM c WHERE changed
