-- Medians of every sensor in the hour before each fault's onset, and while running.
WITH iv AS (
  SELECT id AS log_id, equipment_id, new_status AS status, ts AS start_ts,
         coalesce(lead(ts) OVER w, TIMESTAMP '2026-04-01 00:00:00') AS end_ts, lag(new_status) OVER w AS prev
  FROM status_logs WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
  WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, id)
), long AS (
  SELECT r.id, r.equipment_id, r.ts, u.param, u.value
  FROM sensor_readings r
  CROSS JOIN LATERAL (VALUES ('temperature', r.temperature), ('vibration', r.vibration),
                             ('rpm', r.rpm), ('power_kw', r.power_kw), ('pressure', r.pressure)) AS u(param, value)
  WHERE NOT coalesce(r.temperature = 0 AND r.vibration = 0 AND r.rpm = 0 AND r.power_kw = 0 AND r.pressure = 0, false)
    AND u.value IS NOT NULL AND NOT isnan(u.value)
), usual AS (
  SELECT l.equipment_id, l.param, median(l.value) AS usual
  FROM long l JOIN iv ON iv.equipment_id = l.equipment_id AND iv.status = 'running' AND l.ts >= iv.start_ts AND l.ts < iv.end_ts
  GROUP BY l.equipment_id, l.param
), onsets AS (
  SELECT log_id, equipment_id, start_ts, p.param
  FROM iv CROSS JOIN (VALUES ('temperature'), ('vibration'), ('rpm'), ('power_kw'), ('pressure')) AS p(param)
  WHERE status = 'fault' AND (prev IS NULL OR prev <> 'fault')
), before AS (
  SELECT o.log_id, o.param, count(*) AS n, median(l.value) AS before
  FROM onsets o JOIN long l ON l.equipment_id = o.equipment_id AND l.param = o.param
   AND l.ts >= o.start_ts - INTERVAL 60 MINUTES AND l.ts < o.start_ts
  GROUP BY o.log_id, o.param
)
SELECT o.log_id, o.param, o.equipment_id, o.start_ts, coalesce(b.n, 0) AS n_before, b.before, u.usual,
       CASE WHEN u.usual <> 0 THEN b.before / u.usual END AS ratio
FROM onsets o
LEFT JOIN before b ON b.log_id = o.log_id AND b.param = o.param
LEFT JOIN usual u ON u.equipment_id = o.equipment_id AND u.param = o.param
