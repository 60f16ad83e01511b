-- Reading at exactly the selected time (lowest id), else the machine's latest reading.
WITH exact AS (
  SELECT s.selection_id, r.*,
         row_number() OVER (PARTITION BY s.selection_id ORDER BY r.id) AS rn
  FROM reading_selections s
  JOIN sensor_readings r ON r.equipment_id = s.equipment_id AND r.ts = s.ts
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM sensor_readings
), picked AS (
  SELECT s.selection_id, s.equipment_id, x.selection_id IS NOT NULL AS matched,
         CASE WHEN x.selection_id IS NOT NULL THEN x.id ELSE l.id END AS reading_id,
         CASE WHEN x.selection_id IS NOT NULL THEN x.ts ELSE l.ts END AS ts,
         CASE WHEN x.selection_id IS NOT NULL THEN x.temperature ELSE l.temperature END AS t,
         CASE WHEN x.selection_id IS NOT NULL THEN x.vibration ELSE l.vibration END AS v,
         CASE WHEN x.selection_id IS NOT NULL THEN x.rpm ELSE l.rpm END AS r,
         CASE WHEN x.selection_id IS NOT NULL THEN x.power_kw ELSE l.power_kw END AS p,
         CASE WHEN x.selection_id IS NOT NULL THEN x.pressure ELSE l.pressure END AS pr
  FROM reading_selections s
  JOIN latest l ON l.equipment_id = s.equipment_id AND l.rn = 1
  LEFT JOIN exact x ON x.selection_id = s.selection_id AND x.rn = 1
)
SELECT selection_id, equipment_id, matched, reading_id, ts,
       CASE WHEN isnan(t) THEN NULL ELSE t END AS temperature, CASE WHEN isnan(v) THEN NULL ELSE v END AS vibration, CASE WHEN isnan(r) THEN NULL ELSE r END AS rpm, CASE WHEN isnan(p) THEN NULL ELSE p END AS power_kw, CASE WHEN isnan(pr) THEN NULL ELSE pr END AS pressure
FROM picked
