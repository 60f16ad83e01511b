-- Readings more than ten minutes behind the newest time already received (id order).
WITH seq AS (
  SELECT id, equipment_id, ts,
         max(ts) OVER (PARTITION BY equipment_id ORDER BY id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM sensor_readings
)
SELECT id, equipment_id, ts, max_seen_ts,
       date_diff('microsecond', ts, max_seen_ts) / 60000000.0 AS lateness_minutes
FROM seq
WHERE max_seen_ts IS NOT NULL AND date_diff('microsecond', ts, max_seen_ts) > 600000000
