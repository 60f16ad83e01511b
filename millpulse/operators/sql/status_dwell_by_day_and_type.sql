-- Minutes per machine type, calendar day and status, with the share of the type's time that day.
WITH iv AS (
  SELECT equipment_id, new_status AS status, ts AS start_ts,
         coalesce(lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id),
                  TIMESTAMP '2026-04-01 00:00:00') AS end_ts
  FROM status_logs
  WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', start_ts)::TIMESTAMP, end_ts - INTERVAL 1 MICROSECOND,
                                   INTERVAL 1 DAY)) AS day
  FROM iv WHERE end_ts > start_ts
), typed AS (
  SELECT e.equipment_type, d.day::DATE AS day, d.status, d.equipment_id,
         date_diff('microsecond', greatest(d.start_ts, d.day), least(d.end_ts, d.day + INTERVAL 1 DAY)) AS micros
  FROM days d LEFT JOIN equipment e ON e.id = d.equipment_id
)
SELECT equipment_type, day, status, sum(micros) / 60000000.0 AS minutes, count(DISTINCT equipment_id) AS machines,
       sum(micros) / sum(sum(micros)) OVER (PARTITION BY equipment_type, day) AS share
FROM typed GROUP BY equipment_type, day, status
