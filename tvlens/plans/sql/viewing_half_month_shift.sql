-- Favourite content type in each half of April 2022 and whether it changed.
WITH v AS (
  SELECT file_date, received_at, _source.Contract AS Contract, _source.Mac AS Mac, _source.TotalDuration AS TotalDuration, _source.AppName AS AppName,
         CASE _source.AppName WHEN 'CHANNEL' THEN 'Truyen Hinh' WHEN 'RELAX' THEN 'Giai Tri' WHEN 'CHILD' THEN 'Thieu Nhi'
              WHEN 'FIMS' THEN 'Phim Truyen' WHEN 'VOD' THEN 'Phim Truyen' WHEN 'KPLUS' THEN 'The Thao' WHEN 'SPORT' THEN 'The Thao' END AS type
  FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0'
    AND _source.AppName IN ('CHANNEL', 'RELAX', 'CHILD', 'FIMS', 'VOD', 'KPLUS', 'SPORT')
    AND file_date BETWEEN DATE '2022-04-01' AND DATE '2022-04-30'
), t AS (
  SELECT Contract,
    SUM(CASE WHEN file_date <= DATE '2022-04-15' AND type = 'Giai Tri' THEN TotalDuration END) AS a_gt,
    SUM(CASE WHEN file_date <= DATE '2022-04-15' AND type = 'Phim Truyen' THEN TotalDuration END) AS a_pt,
    SUM(CASE WHEN file_date <= DATE '2022-04-15' AND type = 'The Thao' THEN TotalDuration END) AS a_tt,
    SUM(CASE WHEN file_date <= DATE '2022-04-15' AND type = 'Thieu Nhi' THEN TotalDuration END) AS a_tn,
    SUM(CASE WHEN file_date <= DATE '2022-04-15' AND type = 'Truyen Hinh' THEN TotalDuration END) AS a_th,
    SUM(CASE WHEN file_date > DATE '2022-04-15' AND type = 'Giai Tri' THEN TotalDuration END) AS b_gt,
    SUM(CASE WHEN file_date > DATE '2022-04-15' AND type = 'Phim Truyen' THEN TotalDuration END) AS b_pt,
    SUM(CASE WHEN file_date > DATE '2022-04-15' AND type = 'The Thao' THEN TotalDuration END) AS b_tt,
    SUM(CASE WHEN file_date > DATE '2022-04-15' AND type = 'Thieu Nhi' THEN TotalDuration END) AS b_tn,
    SUM(CASE WHEN file_date > DATE '2022-04-15' AND type = 'Truyen Hinh' THEN TotalDuration END) AS b_th
  FROM v GROUP BY Contract
), g AS (
  SELECT *, greatest(a_gt, a_pt, a_tt, a_tn, a_th) AS ga, greatest(b_gt, b_pt, b_tt, b_tn, b_th) AS gb FROM t
), f AS (
  SELECT Contract,
    CASE WHEN ga IS NULL THEN NULL WHEN a_th = ga THEN 'Truyen Hinh' WHEN a_pt = ga THEN 'Phim Truyen' WHEN a_tt = ga THEN 'The Thao'
         WHEN a_tn = ga THEN 'Thieu Nhi' WHEN a_gt = ga THEN 'Giai Tri' END AS first_half,
    CASE WHEN gb IS NULL THEN NULL WHEN b_th = gb THEN 'Truyen Hinh' WHEN b_pt = gb THEN 'Phim Truyen' WHEN b_tt = gb THEN 'The Thao'
         WHEN b_tn = gb THEN 'Thieu Nhi' WHEN b_gt = gb THEN 'Giai Tri' END AS second_half
  FROM g
)
SELECT Contract, first_half, second_half,
       CASE WHEN first_half IS NOT NULL AND second_half IS NOT NULL THEN first_half <> second_half END AS changed
FROM f
