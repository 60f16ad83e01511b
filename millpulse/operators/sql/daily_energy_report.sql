-- Energy per machine and day, the part used while running, and energy per produced unit.
WITH iv AS (
  SELECT equipment_id, new_status AS status, ts AS start_ts,
         coalesce(lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id), TIMESTAMP '2026-04-01 00:00:00') AS end_ts
  FROM status_logs WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
), usable AS (
  SELECT id, equipment_id, ts, power_kw FROM sensor_readings
  WHERE power_kw >= 0 AND NOT isnan(power_kw) AND power_kw <> 9999
), held AS (
  SELECT id, equipment_id, power_kw, ts AS a,
         least(lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id), ts + INTERVAL 60 MINUTES) AS b,
         lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id) AS following
  FROM usable
), pieces AS (  -- a value holds for an hour at most, so over one midnight at most
  SELECT id, equipment_id, power_kw, a, least(b, CAST(a AS DATE) + INTERVAL 1 DAY) AS b FROM held WHERE following IS NOT NULL
  UNION ALL
  SELECT id, equipment_id, power_kw, CAST(b AS DATE)::TIMESTAMP, b FROM held
  WHERE following IS NOT NULL AND CAST(b AS DATE) > CAST(a AS DATE)
), energy AS (
  SELECT equipment_id, CAST(a AS DATE) AS day, sum(date_diff('microsecond', a, b)) AS us,
         sum(power_kw * date_diff('microsecond', a, b)) AS work
  FROM pieces WHERE b > a GROUP BY 1, 2
), run AS (
  SELECT p.equipment_id, CAST(p.a AS DATE) AS day,
         sum(p.power_kw * date_diff('microsecond', greatest(p.a, iv.start_ts), least(p.b, iv.end_ts))) AS work
  FROM pieces p JOIN iv ON iv.equipment_id = p.equipment_id AND iv.status = 'running' AND iv.start_ts < p.b AND iv.end_ts > p.a
  WHERE p.b > p.a GROUP BY 1, 2
), made AS (
  SELECT equipment_id, CAST(ts AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS production
  FROM production_counts GROUP BY 1, 2
)
SELECT e.equipment_id, e.day, e.us / 3600000000.0 AS hours, e.work / 3600000000.0 AS kwh,
       coalesce(r.work, 0) / 3600000000.0 AS kwh_running, m.production,
       CASE WHEN m.production > 0 THEN e.work / 3600000000.0 / m.production END AS kwh_per_unit
FROM energy e
LEFT JOIN run r ON r.equipment_id = e.equipment_id AND r.day = e.day
LEFT JOIN made m ON m.equipment_id = e.equipment_id AND m.day = e.day
