-- One row per repeat set (machine, time, all measures; NULL = NULL), lowest id kept.
WITH clean AS (
  SELECT id, equipment_id, ts,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration, CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
         CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure
  FROM sensor_readings
)
SELECT min(id) AS id, equipment_id, ts, temperature, vibration, rpm, power_kw, pressure,
       count(*) AS copies
FROM clean
GROUP BY equipment_id, ts, temperature, vibration, rpm, power_kw, pressure
