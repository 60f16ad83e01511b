-- Silences of more than 60 minutes between consecutive readings of a machine.
WITH seq AS (
  SELECT equipment_id, ts,
         lag(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id) AS prev_ts
  FROM sensor_readings
)
SELECT equipment_id, prev_ts AS gap_start, ts AS gap_end,
       date_diff('microsecond', prev_ts, ts) / 60000000.0 AS minutes
FROM seq
WHERE prev_ts IS NOT NULL AND date_diff('microsecond', prev_ts, ts) > 3600000000
