-- Maximal runs of idle readings while the log says 'running'.
WITH iv AS (
  SELECT equipment_id, new_status AS status, ts AS start_ts,
         coalesce(lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id), TIMESTAMP '2026-04-01 00:00:00') AS end_ts
  FROM status_logs WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
), flagged AS (
  SELECT r.id, r.equipment_id, r.ts,
         coalesce(temperature = 0 AND vibration = 0 AND rpm = 0 AND power_kw = 0 AND pressure = 0, false)
         AND EXISTS (SELECT 1 FROM iv WHERE iv.equipment_id = r.equipment_id AND iv.status = 'running'
                     AND r.ts >= iv.start_ts AND r.ts < iv.end_ts) AS stop
  FROM sensor_readings r
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT stop) OVER (PARTITION BY equipment_id ORDER BY ts, id) AS run FROM flagged
)
SELECT arg_min(id, (ts, id)) AS start_id, equipment_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_readings, date_diff('microsecond', min(ts), max(ts)) / 60000000.0 AS minutes
FROM numbered WHERE stop GROUP BY equipment_id, run
