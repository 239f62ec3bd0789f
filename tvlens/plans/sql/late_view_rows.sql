-- Records filed one or more days after the day they were reported.
WITH d AS (
  SELECT DISTINCT log_id, file_date, CAST(date_diff('day', CAST(received_at AS DATE), file_date) AS INTEGER) AS lag_days,
         _source.TotalDuration AS TotalDuration
  FROM view_log WHERE received_at IS NOT NULL
)
SELECT file_date, lag_days, COUNT(*) AS records, CAST(SUM(TotalDuration) AS BIGINT) AS duration
FROM d WHERE lag_days >= 1 GROUP BY file_date, lag_days
