-- Per machine and day of March 2026: status minutes, utilisation, stops, faults,
-- production and temperature and vibration statistics.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY) t(d)
), grid AS (
  SELECT e.id AS equipment_id, d.day FROM equipment e, days d
), iv AS (
  SELECT equipment_id, new_status AS status, ts AS start_ts,
         coalesce(lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id), TIMESTAMP '2026-04-01 00:00:00') AS end_ts
  FROM status_logs WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
), clipped AS (
  SELECT iv.equipment_id, d.day, iv.status,
         date_diff('microsecond', greatest(iv.start_ts, CAST(d.day AS TIMESTAMP)),
                   least(iv.end_ts, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY)) AS us
  FROM iv JOIN days d
    ON iv.start_ts < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AND iv.end_ts > CAST(d.day AS TIMESTAMP)
), time_in AS (
  SELECT equipment_id, day,
         sum(us) FILTER (WHERE status = 'running') AS run_us,
         sum(us) FILTER (WHERE status <> 'running') AS down_us,
         sum(us) FILTER (WHERE status = 'fault') AS fault_us
  FROM clipped GROUP BY equipment_id, day
), events AS (
  SELECT equipment_id, CAST(ts AS DATE) AS day,
         count(*) FILTER (WHERE old_status = 'running' AND new_status <> 'running') AS stops,
         count(*) FILTER (WHERE new_status = 'fault') AS faults
  FROM status_logs GROUP BY equipment_id, CAST(ts AS DATE)
), made AS (
  SELECT equipment_id, CAST(ts AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS production
  FROM production_counts GROUP BY equipment_id, CAST(ts AS DATE)
), sensors AS (
  SELECT equipment_id, CAST(ts AS DATE) AS day,
         avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS avg_temperature,
         max(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS max_temperature,
         avg(CASE WHEN isnan(vibration) THEN NULL ELSE vibration END) AS avg_vibration,
         max(CASE WHEN isnan(vibration) THEN NULL ELSE vibration END) AS max_vibration
  FROM sensor_readings GROUP BY equipment_id, CAST(ts AS DATE)
)
SELECT g.equipment_id, g.day,
       coalesce(t.run_us, 0) / 60000000.0 AS running_minutes,
       coalesce(t.down_us, 0) / 60000000.0 AS down_minutes,
       coalesce(t.fault_us, 0) / 60000000.0 AS fault_minutes,
       CASE WHEN coalesce(t.run_us, 0) + coalesce(t.down_us, 0) > 0
            THEN (coalesce(t.run_us, 0) / 60000000.0)
                 / (coalesce(t.run_us, 0) / 60000000.0 + coalesce(t.down_us, 0) / 60000000.0) END AS utilisation,
       coalesce(ev.stops, 0) AS stops, coalesce(ev.faults, 0) AS faults,
       m.production, s.avg_temperature, s.max_temperature, s.avg_vibration, s.max_vibration
FROM grid g
LEFT JOIN time_in t ON t.equipment_id = g.equipment_id AND t.day = g.day
LEFT JOIN events ev ON ev.equipment_id = g.equipment_id AND ev.day = g.day
LEFT JOIN made m ON m.equipment_id = g.equipment_id AND m.day = g.day
LEFT JOIN sensors s ON s.equipment_id = g.equipment_id AND s.day = g.day
