-- Four gauges per picked machine and time, with the same limits for every machine.
WITH limits(param, warning, critical, gauge_max) AS (
  VALUES ('temperature', 80.0::DOUBLE, 120.0::DOUBLE, 300.0::DOUBLE), ('vibration', 3.0, 5.0, 10.0),
         ('rpm', 1500.0, 2000.0, 3000.0), ('power_kw', 30.0, 40.0, 50.0)
), picked AS (
  SELECT s.selection_id, s.equipment_id,
         coalesce((SELECT min(r.id) FROM sensor_readings r WHERE r.equipment_id = s.equipment_id AND r.ts = s.ts),
                  (SELECT arg_max(r.id, (r.ts, r.id)) FROM sensor_readings r WHERE r.equipment_id = s.equipment_id)) AS reading_id
  FROM reading_selections s
), measured AS (
  SELECT p.*, l.*,
         CASE l.param WHEN 'temperature' THEN r.temperature WHEN 'vibration' THEN r.vibration
                      WHEN 'rpm' THEN r.rpm ELSE r.power_kw END AS raw
  FROM picked p CROSS JOIN limits l LEFT JOIN sensor_readings r ON r.id = p.reading_id
), cleaned AS (
  SELECT *, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v FROM measured
)
SELECT selection_id, param, equipment_id, reading_id, coalesce(v, 0) AS value, v IS NULL AS no_data,
       warning, critical, gauge_max,
       CASE WHEN v >= critical THEN 'critical' WHEN v >= warning THEN 'warning' WHEN v IS NOT NULL THEN 'normal' END AS band
FROM cleaned
