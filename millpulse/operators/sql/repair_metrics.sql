-- Failures, fault and running minutes, MTTR and MTBF per machine.
WITH iv AS (
  SELECT equipment_id, new_status AS status,
         lag(new_status) OVER w AS prev_status,
         date_diff('microsecond', ts,
                   coalesce(lead(ts) OVER w, TIMESTAMP '2026-04-01 00:00:00')) AS micros
  FROM status_logs
  WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
  WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, id)
), agg AS (
  SELECT equipment_id,
         count(*) FILTER (WHERE status = 'fault'
                          AND (prev_status IS NULL OR prev_status <> 'fault')) AS failures,
         coalesce(sum(micros) FILTER (WHERE status = 'fault'), 0) / 60000000.0 AS fault_minutes,
         coalesce(sum(micros) FILTER (WHERE status = 'running'), 0) / 60000000.0 AS uptime_minutes
  FROM iv GROUP BY equipment_id
)
SELECT equipment_id, failures, fault_minutes, uptime_minutes,
       CASE WHEN failures = 0 THEN NULL ELSE fault_minutes / failures END AS mttr,
       CASE WHEN failures = 0 THEN NULL ELSE uptime_minutes / failures END AS mtbf
FROM agg
