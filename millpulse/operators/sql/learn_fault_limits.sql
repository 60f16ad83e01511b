-- Per machine type and sensor: the limit with the highest share of values in the hour before
-- faults at or above it, less that of usual running, and the same for the configured limits.
WITH iv AS (
  SELECT equipment_id, new_status AS status, ts AS start_ts,
         coalesce(lead(ts) OVER w, TIMESTAMP '2026-04-01 00:00:00') AS end_ts, lag(new_status) OVER w AS prev
  FROM status_logs WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
  WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, id)
), long AS (
  SELECT r.equipment_id, r.ts, e.equipment_type, u.param, u.value
  FROM sensor_readings r JOIN equipment e ON e.id = r.equipment_id
  CROSS JOIN LATERAL (VALUES ('temperature', r.temperature), ('vibration', r.vibration),
                             ('rpm', r.rpm), ('power_kw', r.power_kw), ('pressure', r.pressure)) AS u(param, value)
  WHERE NOT coalesce(r.temperature = 0 AND r.vibration = 0 AND r.rpm = 0 AND r.power_kw = 0 AND r.pressure = 0, false)
    AND u.value IS NOT NULL AND NOT isnan(u.value)
), marked AS (
  SELECT equipment_type, param, value,
         EXISTS (SELECT 1 FROM iv WHERE iv.equipment_id = long.equipment_id AND iv.status = 'fault' AND coalesce(iv.prev <> 'fault', true)
                 AND long.ts < iv.start_ts AND long.ts >= iv.start_ts - INTERVAL 60 MINUTES) AS soon,
         EXISTS (SELECT 1 FROM iv WHERE iv.equipment_id = long.equipment_id AND iv.status = 'running'
                 AND long.ts >= iv.start_ts AND long.ts < iv.end_ts) AS running
  FROM long
), sizes AS (
  SELECT m.equipment_type, m.param, count(*) FILTER (soon) AS n_before, count(*) FILTER (NOT soon) AS n_usual,
         coalesce(any_value(l.warning), 50.0) AS warning, coalesce(any_value(l.critical), 80.0) AS critical
  FROM marked m LEFT JOIN (SELECT DISTINCT equipment_type, param, warning, critical FROM sensor_limits) l
    ON l.equipment_type = m.equipment_type AND l.param = m.param
  WHERE soon OR running
  GROUP BY m.equipment_type, m.param
  HAVING n_before > 0 AND n_usual > 0
), counts AS (
  SELECT equipment_type, param, value, count(*) FILTER (soon) AS b, count(*) FILTER (NOT soon) AS u
  FROM marked WHERE soon OR running GROUP BY ALL
), gains AS (
  SELECT s.*, c.value, c.b, c.u,
         sum(c.b) OVER w * s.n_usual - sum(c.u) OVER w * s.n_before AS gain
  FROM counts c JOIN sizes s USING (equipment_type, param)
  WINDOW w AS (PARTITION BY c.equipment_type, c.param ORDER BY c.value DESC)
)
SELECT equipment_type, param, n_before, n_usual,
       arg_max(value, (gain, -value)) AS learned_limit, max(gain) / (n_before * n_usual)::DOUBLE AS learned_gain,
       warning, coalesce(sum(b) FILTER (value >= warning), 0) / n_before - coalesce(sum(u) FILTER (value >= warning), 0) / n_usual AS warning_gain,
       critical, coalesce(sum(b) FILTER (value >= critical), 0) / n_before - coalesce(sum(u) FILTER (value >= critical), 0) / n_usual AS critical_gain
FROM gains
GROUP BY equipment_type, param, n_before, n_usual, warning, critical
