-- Per calendar day and content type: sessions that ran, the most at once and the first moment with that many.
WITH v AS (
  SELECT DISTINCT ON (log_id) received_at AS ends, received_at - to_seconds(_source.TotalDuration) AS starts,
         CASE _source.AppName WHEN 'CHANNEL' THEN 'Truyen Hinh' WHEN 'RELAX' THEN 'Giai Tri' WHEN 'CHILD' THEN 'Thieu Nhi'
              WHEN 'FIMS' THEN 'Phim Truyen' WHEN 'VOD' THEN 'Phim Truyen' WHEN 'KPLUS' THEN 'The Thao' WHEN 'SPORT' THEN 'The Thao' END AS type
  FROM view_log
  WHERE _source.Contract IS NOT NULL AND _source.Contract <> '0' AND received_at IS NOT NULL AND _source.TotalDuration BETWEEN 1 AND 86400
    AND _source.AppName IN ('CHANNEL', 'RELAX', 'CHILD', 'FIMS', 'VOD', 'KPLUS', 'SPORT')
), d AS (
  SELECT CAST(starts AS DATE) AS day, type, starts, ends FROM v
  UNION ALL
  SELECT CAST(ends AS DATE), type, CAST(CAST(ends AS DATE) AS TIMESTAMP), ends FROM v
  WHERE CAST(starts AS DATE) < CAST(ends AS DATE) AND ends > CAST(CAST(ends AS DATE) AS TIMESTAMP)
), e AS (
  SELECT day, type, starts AS moment, 1 AS change FROM d
  UNION ALL
  SELECT day, type, ends, -1 FROM d WHERE CAST(ends AS DATE) = day
), m AS (
  SELECT day, type, moment, SUM(SUM(change)) OVER (PARTITION BY day, type ORDER BY moment) AS running FROM e GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, type ORDER BY running DESC, moment) AS rn FROM m
)
SELECT r.day, r.type, n.sessions, CAST(running AS BIGINT) AS peak, moment AS peak_at
FROM r JOIN (SELECT day, type, COUNT(*) AS sessions FROM d GROUP BY 1, 2) n ON r.day = n.day AND r.type = n.type WHERE rn = 1
