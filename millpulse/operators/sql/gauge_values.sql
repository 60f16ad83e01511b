-- Gauges of each machine's latest reading: available sensors with a non-NULL, non-zero value.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM sensor_readings
), long AS (
  SELECT r.equipment_id, r.id, r.ts, u.param,
         CASE WHEN isnan(u.value) THEN NULL ELSE u.value END AS value
  FROM ranked r
  CROSS JOIN LATERAL (VALUES ('temperature', r.temperature), ('vibration', r.vibration),
                             ('rpm', r.rpm), ('power_kw', r.power_kw), ('pressure', r.pressure)) AS u(param, value)
  WHERE r.rn = 1
), all_long AS (
  SELECT equipment_id, param, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM sensor_readings
  CROSS JOIN LATERAL (VALUES ('temperature', temperature), ('vibration', vibration),
                             ('rpm', rpm), ('power_kw', power_kw), ('pressure', pressure)) AS u(param, value)
), avail AS (
  SELECT equipment_id, param FROM all_long GROUP BY equipment_id, param
  HAVING bool_or(v IS NOT NULL) AND bool_or(v IS NULL OR v <> 0)
), shown AS (
  SELECT l.*, e.equipment_type FROM long l
  JOIN avail a ON a.equipment_id = l.equipment_id AND a.param = l.param
  LEFT JOIN equipment e ON e.id = l.equipment_id
  WHERE l.value IS NOT NULL AND l.value <> 0
), limited AS (
  SELECT s.*,
         CASE WHEN t.param IS NOT NULL THEN t.warning ELSE 50.0 END AS warning,
         CASE WHEN t.param IS NOT NULL THEN t.critical ELSE 80.0 END AS critical,
         coalesce(CASE WHEN t.param IS NOT NULL THEN t.gauge_max END,
                  1.5 * CASE WHEN t.param IS NOT NULL THEN t.critical ELSE 80.0 END) AS gauge_max
  FROM shown s LEFT JOIN sensor_limits t ON t.equipment_type = s.equipment_type AND t.param = s.param
)
SELECT equipment_id, param, id AS reading_id, strftime(ts, '%Y-%m-%dT%H:%M') AS minute, value,
       warning, critical, gauge_max,
       CASE WHEN value >= critical THEN 'critical' WHEN value >= warning THEN 'warning' ELSE 'normal' END AS band
FROM limited
