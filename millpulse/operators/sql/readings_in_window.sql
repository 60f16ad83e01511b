-- Readings of the selected machines from 2026-03-10 (inclusive) to 2026-03-17 (exclusive).
SELECT id, equipment_id, ts,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration, CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
       CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure
FROM sensor_readings
WHERE equipment_id IN (SELECT equipment_id FROM reading_selections)
  AND ts >= TIMESTAMP '2026-03-10 00:00:00' AND ts < TIMESTAMP '2026-03-17 00:00:00'
ORDER BY equipment_id, ts, id
