-- One alert per entry into fault, with the name and whether an earlier-id entry has a later time.
WITH seq AS (
  SELECT *, max(ts) OVER (PARTITION BY equipment_id ORDER BY id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM status_logs
)
SELECT s.id AS log_id, s.equipment_id, e.name, s.ts, s.reason, coalesce(s.seen > s.ts, false) AS is_late
FROM seq s LEFT JOIN equipment e ON e.id = s.equipment_id
WHERE s.new_status = 'fault'
