-- First, last, lowest and highest value per machine, sensor and clock hour; NULL where an hour has none.
WITH long AS (
  SELECT r.id, u.param, r.equipment_id, r.ts, date_trunc('hour', r.ts) AS hour, CASE WHEN NOT isnan(u.value) THEN u.value END AS value
  FROM sensor_readings r
  CROSS JOIN LATERAL (VALUES ('temperature', r.temperature), ('vibration', r.vibration),
                             ('rpm', r.rpm), ('power_kw', r.power_kw), ('pressure', r.pressure)) AS u(param, value)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id, param, hour, value IS NULL ORDER BY ts, id) AS first,
         row_number() OVER (PARTITION BY equipment_id, param, hour, value IS NULL ORDER BY ts DESC, id DESC) AS last,
         row_number() OVER (PARTITION BY equipment_id, param, hour, value IS NULL ORDER BY value, ts, id) AS lowest,
         row_number() OVER (PARTITION BY equipment_id, param, hour, value IS NULL ORDER BY value DESC, ts, id) AS highest,
         count(value) OVER (PARTITION BY equipment_id, param, hour) AS n
  FROM long
)
SELECT id, param, equipment_id, ts, value
FROM placed
WHERE CASE WHEN n = 0 THEN first = 1 ELSE value IS NOT NULL AND 1 IN (first, last, lowest, highest) END
