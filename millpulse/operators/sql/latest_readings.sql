-- The newest whole reading of every machine (highest ts, then id), NaN as NULL.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY ts DESC, id DESC) AS rn
  FROM sensor_readings
)
SELECT equipment_id, id, ts,
       CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration, CASE WHEN isnan(rpm) THEN NULL ELSE rpm END AS rpm,
       CASE WHEN isnan(power_kw) THEN NULL ELSE power_kw END AS power_kw, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure
FROM ranked WHERE rn = 1
