-- Re-delivered records per file day.
WITH c AS (SELECT file_date, log_id, COUNT(*) AS n FROM view_log GROUP BY file_date, log_id)
SELECT file_date, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_records,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows, MAX(n) AS max_copies
FROM c GROUP BY file_date
