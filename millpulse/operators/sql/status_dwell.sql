-- Minutes and interval count per machine and status up to the as-of time.
WITH iv AS (
  SELECT equipment_id, new_status AS status,
         date_diff('microsecond', ts,
                   coalesce(lead(ts) OVER (PARTITION BY equipment_id ORDER BY ts, id),
                            TIMESTAMP '2026-04-01 00:00:00')) AS micros
  FROM status_logs
  WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
)
SELECT equipment_id, status, sum(micros) / 60000000.0 AS minutes, count(*) AS n_intervals
FROM iv GROUP BY equipment_id, status
