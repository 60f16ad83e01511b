-- Every fault interval with its length, opening reason and the status that ended it.
WITH iv AS (
  SELECT id AS log_id, equipment_id, new_status AS status, ts AS start_ts, reason,
         lead(ts) OVER w AS next_ts, lead(new_status) OVER w AS next_status
  FROM status_logs
  WHERE ts < TIMESTAMP '2026-04-01 00:00:00'
  WINDOW w AS (PARTITION BY equipment_id ORDER BY ts, id)
)
SELECT log_id, equipment_id, start_ts,
       coalesce(next_ts, TIMESTAMP '2026-04-01 00:00:00') AS end_ts,
       date_diff('microsecond', start_ts,
                 coalesce(next_ts, TIMESTAMP '2026-04-01 00:00:00')) / 60000000.0 AS minutes,
       reason, next_status AS ended_by
FROM iv WHERE status = 'fault'
