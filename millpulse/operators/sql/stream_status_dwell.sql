-- Minutes per machine and status over closed intervals (every entry but the machine's last).
WITH seq AS (
  SELECT equipment_id, new_status AS status, ts,
         lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id) AS next_ts
  FROM status_logs
)
SELECT equipment_id, status, sum(date_diff('microsecond', ts, next_ts)) / 60000000.0 AS minutes,
       count(*) AS n_intervals
FROM seq WHERE next_ts IS NOT NULL GROUP BY equipment_id, status
