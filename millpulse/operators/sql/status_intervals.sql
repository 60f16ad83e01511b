-- Half-open status intervals per machine, the last one ending at the as-of time.
SELECT id AS log_id, equipment_id, new_status AS status, ts AS start_ts,
       coalesce(lead(ts) OVER w, TIMESTAMP '2026-04-01 00:00:00') AS end_ts,
       date_diff('microsecond', ts,
                 coalesce(lead(ts) OVER w, TIMESTAMP '2026-04-01 00:00:00')) / 60000000.0 AS minutes
FROM status_logs
WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, id)
