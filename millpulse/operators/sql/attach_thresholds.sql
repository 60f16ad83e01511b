-- One row per reading and parameter with the limits for its machine type.
WITH long AS (
  SELECT r.id, r.equipment_id, r.ts, e.equipment_type, u.param,
         CASE WHEN isnan(u.value) THEN NULL ELSE u.value END AS value
  FROM sensor_readings r
  LEFT JOIN equipment e ON e.id = r.equipment_id
  CROSS JOIN LATERAL (VALUES (1, 'temperature', r.temperature), (2, 'vibration', r.vibration),
                             (3, 'rpm', r.rpm), (4, 'power_kw', r.power_kw),
                             (5, 'pressure', r.pressure)) AS u(k, param, value)
), limited AS (
  SELECT l.*,
         CASE WHEN s.param IS NOT NULL THEN s.warning ELSE 50.0 END AS warning,
         CASE WHEN s.param IS NOT NULL THEN s.critical ELSE 80.0 END AS critical,
         coalesce(CASE WHEN s.param IS NOT NULL THEN s.gauge_max END,
                  1.5 * CASE WHEN s.param IS NOT NULL THEN s.critical ELSE 80.0 END) AS gauge_max,
         CASE WHEN s.param IS NOT NULL THEN 'configured' ELSE 'default' END AS limits_source
  FROM long l
  LEFT JOIN sensor_limits s ON s.equipment_type = l.equipment_type AND s.param = l.param
), banded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL WHEN value >= critical THEN 'critical'
                 WHEN value >= warning THEN 'warning' ELSE 'normal' END AS band
  FROM limited
)
SELECT id, equipment_id, ts, param, value, equipment_type, warning, critical, gauge_max, limits_source
FROM limited
